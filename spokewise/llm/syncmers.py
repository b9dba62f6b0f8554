"""Document fingerprinting and positional matching using closed syncmers (Edgar, 2021).

A k-mer of the text's UTF-8 bytes is an anchor if its first or last s-mer has the minimum hash.
Selection depends only on the k-mer, so a passage has the same anchors at any offset. Every window
of k - s consecutive k-mers contains an anchor, so long shared passages are always detected.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest, xxh64_intdigest

from spokewise.llm.texts import text_or_empty
from spokewise.llm.workers import make_arrow_udf

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRETCH_BYTES = 2**20

_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)
_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_COMPARISON_RESULT_TYPE = pa.struct(
    {"fingerprint": pa.string(), "comparisons": pa.list_(_COMPARISON_TYPE)}
)
_COMPARISON_RESULT_DDL = (
    "fingerprint string, comparisons array<struct<fingerprint string, likeness double, "
    "spans array<struct<start long, other_start long, length long>>>>"
)


class Anchors(NamedTuple):
    """A text's anchors in position order: byte offsets, hashes, and the anchor width in bytes."""

    positions: np.ndarray
    hashes: np.ndarray
    width: int

    def fingerprint(self) -> str:
        return xxh3_128_hexdigest(
            np.concatenate([self.positions, self.hashes]).astype("<i8")
        )


@dataclass(frozen=True)
class Syncmers:
    """Selects `k`-byte anchors by their `s`-byte substrings, with density about 2 / (k - s + 1)."""

    k: int = 24
    s: int = 8

    def __post_init__(self):
        if not 1 <= self.s <= 8 or self.k <= self.s:
            raise ValueError("s must be from 1 to 8, and less than k")

    def _in_stretch(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        windows = np.ndarray(len(data) - self.s + 1, "<u8", data + bytes(8), strides=1)
        smer_hashes = (windows & (256**self.s - 1)) * _HASH_MULTIPLIER
        sort_keys = (smer_hashes >> 32).astype(np.uint32)
        last_offset = self.k - self.s
        minima, window_size = sort_keys, 1
        while window_size <= last_offset:
            step = min(window_size, last_offset + 1 - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        positions = np.flatnonzero(
            (sort_keys[:-last_offset] == minima) | (sort_keys[last_offset:] == minima)
        )

        hashes = smer_hashes[positions + last_offset]
        for offset in range(0, last_offset, self.s):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + smer_hashes[
                positions + offset
            ]
        return positions, hashes.view(np.int64)

    def anchors(self, data: bytes) -> Anchors:
        """Find the closed syncmers. Non-empty text too short to have one is a single anchor."""
        positions, hashes = [], []
        for start in range(0, len(data) - self.k + 1, _STRETCH_BYTES):
            chunk_positions, chunk_hashes = self._in_stretch(
                data[start : start + _STRETCH_BYTES + self.k - 1]
            )
            positions.append(chunk_positions + start)
            hashes.append(chunk_hashes)
        if any(map(len, hashes)):
            return Anchors(np.concatenate(positions), np.concatenate(hashes), self.k)
        text_hash = np.array([xxh64_intdigest(data)] if data else [], np.uint64).view(
            np.int64
        )
        return Anchors(np.zeros_like(text_hash), text_hash, len(data))


class _Matchable:
    """Anchors indexed by hash. The nth occurrence of a hash matches only another text's nth."""

    def __init__(self, anchors: Anchors):
        self.anchors = anchors
        self.fingerprint = anchors.fingerprint()
        sort_idx = np.argsort(anchors.hashes, kind="stable")
        self._hashes = anchors.hashes[sort_idx]
        self._positions = anchors.positions[sort_idx]
        self._repeats = np.arange(len(sort_idx)) - np.searchsorted(
            self._hashes, self._hashes
        )

    def _matches(self, other: "_Matchable") -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of matching anchors and their relative shifts in `other`."""
        other_idx = np.searchsorted(other._hashes, self._hashes) + self._repeats
        idx = np.flatnonzero(other_idx < len(other._hashes))
        idx = idx[other._hashes[other_idx[idx]] == self._hashes[idx]]
        idx = idx[np.argsort(self._positions[idx])]
        return (
            self._positions[idx],
            other._positions[other_idx[idx]] - self._positions[idx],
        )

    def compare(
        self, other: "_Matchable"
    ) -> tuple[str, float, list[tuple[int, int, int]]]:
        positions, shifts = self._matches(other)
        width = self.anchors.width
        anchor_counts = (len(self._hashes), len(other._hashes))
        if not len(positions):
            return other.fingerprint, float(not any(anchor_counts)), []
        breaks = (
            np.flatnonzero((np.diff(shifts) != 0) | (np.diff(positions) > width)) + 1
        )
        run_starts = np.concatenate([[0], breaks])
        run_ends = np.concatenate([breaks, [len(positions)]])
        is_span = run_ends - run_starts >= min(2, *anchor_counts)
        run_starts = run_starts[is_span]
        run_ends = run_ends[is_span]
        span_starts = positions[run_starts]
        num_matched = int((run_ends - run_starts).sum())
        spans = (
            span_starts,
            span_starts + shifts[run_starts],
            positions[run_ends - 1] + width - span_starts,
        )
        similarity = num_matched / (sum(anchor_counts) - num_matched)
        return (
            other.fingerprint,
            similarity,
            list(zip(*(column.tolist() for column in spans))),
        )


def with_anchors(
    documents: DataFrame, syncmers: Syncmers = Syncmers(), text_column: str = "text"
) -> DataFrame:
    """Add the full text's `anchors` (byte `position`, `hash`) and their digest, `fingerprint`.

    Identical texts have identical fingerprints. Null or empty text has no anchors, and very short
    text is a single anchor. If s-mers tie for the minimum hash, the k-mer is selected when any of
    them is first or last. Rows are processed independently, without a shuffle: duplicates are
    preserved, and empty input produces empty output.
    """

    def find_anchors(texts: pa.Array) -> pa.Array:
        anchors_per_text = list(
            map(syncmers.anchors, texts.cast(pa.large_binary()).to_pylist())
        )
        columns = [
            pa.array(
                [anchors.fingerprint() for anchors in anchors_per_text], pa.string()
            ),
            pa.array(
                [anchors.positions for anchors in anchors_per_text],
                pa.list_(pa.int64()),
            ),
            pa.array(
                [anchors.hashes for anchors in anchors_per_text], pa.list_(pa.int64())
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "position", "hash"])

    result_type = "fingerprint string, position array<long>, hash array<long>"
    result = make_arrow_udf(find_anchors, result_type)(text_or_empty(text_column))
    anchors = F.arrays_zip(
        result["position"].alias("position"), result["hash"].alias("hash")
    )
    return documents.withColumns(
        {"anchors": anchors, "fingerprint": result["fingerprint"]}
    )


def with_comparisons(
    df: DataFrame,
    other_columns: list[str],
    syncmers: Syncmers = Syncmers(),
    text_column: str = "text",
) -> DataFrame:
    """Add the text's `fingerprint` (see `with_anchors`) and its `comparisons` with other texts.

    Each of `other_columns` produces one comparison: that text's `fingerprint`, the shared `spans`
    (`start`, `other_start` and `length`, in bytes), and a `likeness` score. A span is a run of two
    or more overlapping anchors at the same relative positions in both texts, or a single anchor if
    either text has only one. `likeness` is the Jaccard similarity of the anchors, counting only
    matches within spans: 1 for identical texts, including when both are null or empty, and 0 if
    they share no passage.
    """

    def compare_texts(text_arrays: pa.Array) -> pa.Array:
        # Cache because consecutive rows often share a text, e.g. revisions of one document.
        @lru_cache(maxsize=2 * len(other_columns) + 2)
        def build_anchor_index(data: bytes) -> _Matchable:
            return _Matchable(syncmers.anchors(data))

        output_rows = []
        for texts in text_arrays.to_pylist():
            index, *other_indexes = map(build_anchor_index, texts)
            output_rows.append(
                (index.fingerprint, list(map(index.compare, other_indexes)))
            )
        return pa.array(output_rows, _COMPARISON_RESULT_TYPE)

    texts = [
        text_or_empty(name).cast("binary") for name in (text_column, *other_columns)
    ]
    result = make_arrow_udf(compare_texts, _COMPARISON_RESULT_DDL)(F.array(*texts))
    return df.withColumns(
        {name: result[name] for name in ("fingerprint", "comparisons")}
    )
