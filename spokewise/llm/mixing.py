"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order, repeated per epoch and split into blocks.
A document belongs to the block containing its midpoint, and a source's target is an exact quota of
blocks. A binary tree over the output shards splits the quotas: each node divides its blocks between
its two children by sampling without replacement. Each node has its own seed, so a shard computes
its counts by descending from the root, independently of other shards. It then takes that many
blocks from its own range of each source's permutation and shuffles their documents locally.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.frames import unwrap_rows, with_shuffled_offset, wrap_rows
from spokewise.llm.texts import document_key, text_or_empty, word_count
from spokewise.session import add_package_to_worker_path
from spokewise.sources.scratch import checkpoint_rows

# Source targets are computed on the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000
# NumPy's sampler requires fewer than a billion items. The block size grows to respect this limit.
_MAX_BLOCKS = 5 * 10**8
# Documents above this fraction of their source count as large, so a source has fewer than 200.
_LARGE_DOCUMENT_SHARE = 0.005
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sizes are measured in words.

    Attributes:
        weights: Weight per source; unlisted sources are excluded. Alternatively, a function that
            returns weights for the list of all sources, sorted by code point with null last.
        size_factor: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of times a document may be sampled. A source's shortfall is
            redistributed among the other sources by weight.
        block_words: Size of the blocks assigned to shards.
        shard_words: Size of a shard, which is shuffled by a single task.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]
    size_factor: float = 1.0
    max_epochs: int = 1
    block_words: int = 4_096
    shard_words: int = 2**21
    seed: int = 0

    def __post_init__(self):
        if (
            self.size_factor < 0
            or min(self.max_epochs, self.block_words, self.shard_words) < 1
        ):
            raise ValueError(
                "size_factor may not be negative, and the limits must be positive"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count for each source."""
        sources = list(sizes)
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else map(self.weights.get, sources)
        )
        weights = {
            source: Fraction(w)
            for source, w in zip(sources, raw_weights, strict=True)
            if w
        }
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("weights may not be negative")
        targets = dict.fromkeys(sources, 0.0)
        remaining_words = Fraction(self.size_factor) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Process sources in order of exhaustion, so a single pass redistributes every shortfall.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            allocation = remaining_words * weights[source] / remaining_weight
            target = min(allocation, self.max_epochs * sizes[source])
            targets[source] = float(target)
            remaining_words -= target
            remaining_weight -= weights[source]
        return targets


def get_shard_draw_ranges(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's start offset and block count within each source's permutation."""
    total = int(quotas.sum())
    low = 0
    high = num_shards
    starts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        mid = (low + high) // 2
        n_left = total * mid // num_shards - total * low // num_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, n_left
        )
        if shard < mid:
            high, counts = mid, left
        else:
            low = mid
            starts = starts + left
            counts = counts - left
    return starts, counts


def permute_indices(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map `indices` through a seeded permutation of `range(size)` without materializing it.

    Uses a Feistel network with cycle walking: out-of-range values are permuted again.
    """
    half_bits = max(1, ceil((size - 1).bit_length() / 2))
    round_keys = np.random.SeedSequence(seed).generate_state(4, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & (2**half_bits - 1)
        for key in round_keys:
            mixed = (right ^ key) * _HASH_MULTIPLIER
            left, right = right, left ^ (
                (mixed ^ mixed >> 29) * _HASH_MULTIPLIER >> (64 - half_bits)
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return one row per `block` in each source's quota, with its assigned `shard`."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = get_shard_draw_ranges(quotas, num_shards, shard, seed)
            blocks = [
                permute_indices(
                    starts[i] + np.arange(counts[i]), int(quotas[i]), [seed, i]
                )
                for i in np.flatnonzero(counts)
            ]
            if blocks:
                sources = np.repeat(np.arange(len(quotas)), counts)
                columns = [
                    sources,
                    np.concatenate(blocks),
                    np.full(len(sources), shard),
                ]
                yield pa.record_batch(columns, ["source_number", "block", "shard"])

    add_package_to_worker_path(spark)
    num_partitions = min(num_shards, spark.sparkContext.defaultParallelism)
    shards_df = spark.range(num_shards, numPartitions=num_partitions)
    return shards_df.mapInArrow(
        assign_blocks, "source_number long, block long, shard long"
    )


def _source_sort_key(seed: int) -> Column:
    """Return a hash-based sort key that places large documents first or last in their source.

    A large document at the final epoch's cutoff would make a small source miss its target widely.
    It sorts first with the same probability that the final epoch samples any other document, unless
    it fits on only one side of the cutoff. The largest documents sort closest to either end.
    """
    key_hash = F.xxhash64(F.lit(seed), "key")
    size = F.col("size")
    source_size = F.col("source_size")
    cutoff = F.col("target") % source_size
    is_sampled = (key_hash / 2.0**64 + 0.5) * source_size < cutoff
    sorts_first = is_sampled & (size <= cutoff) | (size > source_size - cutoff)
    large_doc_key = F.when(sorts_first, -1).otherwise(1) * (
        size - source_size + (2**63 - 1)
    )
    return F.when(size > source_size * _LARGE_DOCUMENT_SHARE, large_doc_key).otherwise(
        key_hash
    )


class MixPlan:
    """A sampling plan for a corpus mix. Planning reads the texts once and shuffles only sizes.

    Documents are never split, so a source misses its target by at most half a document. The mix is
    deterministic for the same rows and config, regardless of partitioning.

    Null is treated as a regular source. Null, empty or blank texts have no words and are never
    sampled. Ids may be null. Rows with the same source, id and text all count towards the size and
    are included or excluded together as one document. Empty input yields an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        config: MixConfig,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._documents = documents
        self._recipe = config
        self._id_column = id_column
        source = F.col(source_column).cast("string")
        self._key = document_key(id_column, text_column).withField("source", source)
        size = word_count(text_or_empty(text_column))
        self._sizes = checkpoint_rows(
            documents.select(self._key.alias("key"), size.alias("size"))
        )

        sizes = self._source_sizes()
        targets = np.array(list(config.targets(sizes).values()), float)
        block_words = max(config.block_words, targets.sum() / _MAX_BLOCKS)
        self._quotas = np.ceil(targets / block_words).astype(np.int64)
        self.shards = max(1, ceil(targets.sum() / config.shard_words))
        sources = {
            "source": pa.array(list(sizes), pa.string()),
            "source_number": np.arange(len(sizes)),
            "source_size": pa.array(list(sizes.values()), pa.int64()),
            "target": targets,
            "quota": self._quotas,
        }
        self._sources = documents.sparkSession.createDataFrame(pa.table(sources))

    def _source_sizes(self) -> dict[Source, int]:
        totals = self._sizes.groupBy("key.source").agg(F.sum("size"))
        totals = (
            totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"a mix weighs at most {MAX_SOURCES} sources; group them first"
            )
        return dict(totals)

    def _with_source(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._sources), F.equal_null("key.source", "source"))

    def _placements(self) -> DataFrame:
        """Return one row per sampled copy of a document, with its `key`, `epoch` and `shard`."""
        config = self._recipe
        doc_sizes = (
            self._sizes.filter("size > 0")
            .groupBy("key")
            .agg(F.sum("size").alias("size"))
        )
        eligible = self._with_source(doc_sizes).filter("quota > 0")
        sort_key = _source_sort_key(config.seed)
        offsets = with_shuffled_offset(
            eligible, "source_number", sort_key, "key", F.col("size")
        )

        last_epoch = F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
        copies = offsets.withColumn(
            "epoch", F.explode_outer(F.sequence(F.lit(0), last_epoch))
        )
        midpoint = (
            F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
        )
        blocks = copies.withColumn(
            "block", F.floor(midpoint / F.col("target") * F.col("quota"))
        )
        assignments = _assign_blocks_to_shards(
            self._sizes.sparkSession, self._quotas, self.shards, config.seed
        )
        return blocks.join(
            assignments.hint("merge"), ["source_number", "block"]
        ).select("key", "epoch", "shard")

    def documents(self, with_placement: bool = True) -> DataFrame:
        """Return the mixed rows, one per sampled copy. Each shard is shuffled within one partition.

        `with_placement` adds `shard`, `epoch` and `shuffle_key`, the sort key within a shard.
        """
        sampled = wrap_rows(self._documents, key=self._key).join(
            self._placements(), "key"
        )
        shuffle_key = F.xxhash64(F.lit(self._recipe.seed), "epoch", "key")
        shuffled = sampled.withColumn("shuffle_key", shuffle_key).repartition("shard")
        ordered = shuffled.sortWithinPartitions("shard", "shuffle_key")
        return unwrap_rows(
            ordered, *(("shard", "epoch", "shuffle_key") if with_placement else ())
        )

    def tally(self) -> DataFrame:
        """Return each row's id, `size`, `source_size`, `target` and words sampled (`taken`)."""
        copy_counts = (
            self._placements().groupBy("key").agg(F.count("*").alias("copies"))
        )
        return self._with_source(self._sizes.join(copy_counts, "key", "left")).select(
            F.col("key.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.zeroifnull("copies")).alias("taken"),
            "source",
        )
