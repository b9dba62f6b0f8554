"""Near-duplicate removal using SimHash and exact, tiled fingerprint comparison.

The difference between two fingerprints' population counts (popcounts) is a lower bound on their
Hamming distance. Distinct fingerprints are therefore grouped into tiles by popcount, and only tiles
whose popcounts are within the radius are compared exhaustively, using NumPy XOR and bit counts.

The bound also holds when popcount differences are summed over disjoint parts of a fingerprint.
Larger corpora use as many parts as they can while keeping tiles well filled, which prunes more tile
pairs: 50% with one part and 96% with four.

With more parts than that, each tile would be paired with hundreds of others. Millions of
fingerprints are therefore first assigned to overlapping buckets of a few thousand, such that every
matching pair shares a bucket, and tiles are compared within each bucket. The choice of parts and
buckets does not affect which pairs match.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat
from math import ceil, comb, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokewise.functions import typed_literal
from spokewise.llm.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
    iter_star_batches,
)
from spokewise.llm.frames import salted_join, unwrap_rows, wrap_rows
from spokewise.llm.texts import document_key, text_or_empty
from spokewise.llm.workers import make_arrow_udf, iter_segments
from spokewise.operators.joins import broadcast_if_small
from spokewise.session import add_package_to_worker_path
from spokewise.sources.scratch import checkpoint_rows

_SPACE = re.compile(rb"\s")
_SEGMENT_BYTES = 2**20
_MAX_PARTS = 16
_MAX_NEIGHBOUR_CELLS = 8_192
# Switch to bucketing when the corpus is large enough to use more parts than this.
_MAX_UNBUCKETED_PARTS = 4
_FINGERPRINTS_PER_BUCKET = 8_192
_MAX_MASKS = 128
# Below this many fingerprints per tile, shuffling tiles costs more than comparing them.
_MIN_OCCUPANCY = 256
# Number of pairs compared at once, sized to fit in the CPU cache.
_PAIRS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. The last four affect only performance.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between matching fingerprints.
        seed: XXH64 seed for hashing shingles.
        tile_size: Approximate maximum number of fingerprints per tile.
        parts: Number of fingerprint parts with separate popcounts. Default depends on corpus size.
        bucket_bits: Number of bits shared within a bucket. Default depends on corpus size.
        task_edges: Maximum number of edges a task merges in memory.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 2_048
    parts: int | None = None
    bucket_bits: int | None = None
    task_edges: int = MAX_EDGES_PER_TASK

    def __post_init__(self):
        if self.radius < 0 or min(self.shingle_words, self.tile_size) < 1:
            raise ValueError(
                "radius may not be negative, and the sizes must be positive"
            )
        if self.parts is not None and not 1 <= self.parts <= _MAX_PARTS:
            raise ValueError(f"parts must be from 1 to {_MAX_PARTS}")
        if self.bucket_bits is not None and not 0 <= self.bucket_bits <= 64:
            raise ValueError("bucket_bits must be from 0 to 64")

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash: the bits set in over half of the shingle hashes, counting repeats.

        Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle
        is treated as a single shingle, and text with no words returns 0.
        """
        bit_counts, num_shingles, words = 0, 0, []
        for segment in iter_segments(text, _SPACE, _SEGMENT_BYTES):
            words = (
                words[max(len(words) - self.shingle_words + 1, 0) :]
                + segment.lower().split()
            )
            shingles = map(
                b" ".join, zip(*(words[i:] for i in range(self.shingle_words)))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        if not num_shingles:
            return xxh64_intdigest(b" ".join(words), self.seed) if words else 0
        return int.from_bytes(np.packbits(bit_counts > num_shingles // 2), "little")


def _steps(num_parts: int, radius: int) -> list[tuple[int, ...]]:
    """Enumerate all vectors of per-part popcount differences with L1 norm at most `radius`."""
    if num_parts == 0:
        return [()]
    return [
        (step, *rest)
        for step in range(-radius, radius + 1)
        for rest in _steps(num_parts - 1, radius - abs(step))
    ]


def _choose_num_parts(num_fingerprints: int, radius: int) -> int:
    for num_parts in range(2, _MAX_PARTS + 1):
        # Two random n-bit parts have equal popcounts with probability about 1 / sqrt(pi * n).
        occupancy = num_fingerprints / (pi * 64 / num_parts) ** (num_parts / 2)
        if (
            occupancy < _MIN_OCCUPANCY
            or len(_steps(num_parts, radius)) > _MAX_NEIGHBOUR_CELLS
        ):
            return num_parts - 1
    return _MAX_PARTS


def build_bucket_masks(num_bits: int, radius: int) -> list[int]:
    """Build masks of about `num_bits` bits so any pair within `radius` is equal under some mask.

    The bits are split into disjoint blocks, and each mask omits `radius` of them. A matching pair
    can differ in at most that many blocks. Uses fewer bits if the mask limit would be exceeded.
    """
    for shared_bits in range(num_bits, 0, -1):
        for blocks_per_mask in range(1, shared_bits + 1):
            width, num_blocks = (
                ceil(shared_bits / blocks_per_mask),
                blocks_per_mask + radius,
            )
            if (
                num_blocks * width < 64
                and comb(num_blocks, blocks_per_mask) <= _MAX_MASKS
            ):
                blocks = [(2**width - 1) << (width * i) for i in range(num_blocks)]
                return list(map(sum, combinations(blocks, blocks_per_mask)))
    return [0]


def _plan_tiling(num_fingerprints: int, settings: SimHash) -> tuple[list[int], int]:
    """Return the bucket masks and the number of popcount parts to use within each bucket."""
    bucket_bits = settings.bucket_bits
    radius = settings.radius
    if bucket_bits is None:
        is_large = _choose_num_parts(num_fingerprints, radius) > _MAX_UNBUCKETED_PARTS
        bucket_bits = (
            (num_fingerprints // _FINGERPRINTS_PER_BUCKET).bit_length()
            if is_large
            else 0
        )
    masks = build_bucket_masks(bucket_bits, radius)
    return masks, settings.parts or _choose_num_parts(
        num_fingerprints >> masks[0].bit_count(), radius
    )


def _population_counts(num_parts: int) -> Column:
    bounds = pairwise(64 * part // num_parts for part in range(num_parts + 1))
    part_bits = (
        F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - (end - start))
        for start, end in bounds
    )
    return F.array(*map(F.bit_count, part_bits))


def _build_tile_pairs(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return the candidate tile pairs as `members` and `others`, including self-pairs."""
    masks, num_parts = _plan_tiling(fingerprints.count(), settings)
    buckets = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    cells = fingerprints.select(
        "fingerprint", _population_counts(num_parts).alias("counts")
    )
    cells = cells.withColumn("bucket", F.explode(F.array(*buckets)))
    cell_keys = ["bucket", "counts"]
    tile_counts = cells.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / settings.tile_size).alias("tiles")
    )
    tile_counts = broadcast_if_small(checkpoint_rows(tile_counts))
    joined_df = cells.join(tile_counts, cell_keys)
    tiles = joined_df.groupBy(
        *cell_keys, F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    )
    tiles = checkpoint_rows(tiles.agg(F.collect_list("fingerprint").alias("members")))

    # A step and its negation produce the same cell pair, so keep only one of them.
    steps = [
        step for step in _steps(num_parts, settings.radius) if step >= (0,) * num_parts
    ]
    probes = tiles.withColumn(
        "step", F.explode(typed_literal(steps, "array<array<int>>"))
    ).select(
        "bucket",
        F.zip_with("counts", "step", lambda count, step: count + step).alias("counts"),
        F.when(F.forall("step", lambda step: step == 0), F.col("tile"))
        .otherwise(0)
        .alias("first"),
        F.col("members").alias("others"),
    )
    # Include the tile in the join key to spread a skewed cell across many tasks.
    target_tile = F.explode(F.sequence("first", F.col("tiles") - 1))
    tile_probes = probes.join(tile_counts, cell_keys).withColumn("tile", target_tile)
    return tile_probes.join(tiles.hint("merge"), [*cell_keys, "tile"]).select(
        "members", "others"
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple]:
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            left_idx, right_idx = np.nonzero((distances <= radius) & (distances > 0))
            yield chunk[left_idx], right[right_idx]


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Label each distinct `fingerprint` that has a match with its connected `component`.

    Fingerprints absent from the result are their own component. Tasks emit only non-redundant
    edges, so a dense near-duplicate cluster does not produce a quadratic number of pairs.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_chunks = (
            pairs
            for batch in batches
            for tile_pair in zip(*batch.columns)
            for pairs in _find_pairs_within_radius(
                *(tile.values.to_numpy() for tile in tile_pair), settings.radius
            )
        )
        return iter_star_batches(edge_chunks, settings.task_edges)

    add_package_to_worker_path(fingerprints.sparkSession)
    edges = _build_tile_pairs(fingerprints, settings).mapInArrow(
        compare_tiles, "a long, b long"
    )
    return connected_components(edges, settings.task_edges).toDF(
        "fingerprint", "component"
    )


def _fingerprint_documents(
    documents: DataFrame, settings: SimHash, id_column: str, text_column: str
) -> DataFrame:
    def simhash(texts: pa.Array) -> pa.Array:
        values = map(settings.fingerprint, texts.cast(pa.large_binary()).to_pylist())
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    fingerprint = make_arrow_udf(simhash, "long")(text_or_empty(text_column))
    key = document_key(id_column, text_column)
    return checkpoint_rows(
        documents.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )


def _group_by_fingerprint(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its `component`."""
    sort_key = F.struct(F.isnull("key.id").alias("lacks_id"), "key")
    distinct_df = checkpoint_rows(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labelled_df = distinct_df.join(
        cluster_fingerprints(distinct_df, settings), "fingerprint", "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its component.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are matched like
    any other. Duplicate rows are preserved. `component_id` is null only if all ids in the group are
    null. Empty input produces empty output. Fingerprints are deduplicated before comparison.
    """
    fingerprints = _fingerprint_documents(documents, settings, id_column, text_column)
    components = checkpoint_rows(_group_by_fingerprint(fingerprints, settings))
    component_ids = components.groupBy("component").agg(
        F.min("first.key.id").alias("component_id")
    )
    labelled_df = salted_join(
        components, component_ids, "component", spread_by="fingerprint"
    )
    groups = salted_join(fingerprints, labelled_df, "fingerprint", spread_by="key")
    return groups.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id, unchanged, from each of the `near_duplicate_groups`.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, one
    is kept arbitrarily.
    """
    components = _group_by_fingerprint(
        _fingerprint_documents(documents, settings, id_column, text_column), settings
    )
    canonical_keys = (
        components.groupBy("component")
        .agg(F.min("first")["key"].alias("key"))
        .select("key")
    )
    keyed_df = wrap_rows(documents, key=document_key(id_column, text_column))
    canonical_df = keyed_df.join(canonical_keys.hint("merge"), "key", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unwrap_rows(canonical_df.withColumn("place", row_number).filter("place = 1"))
