"""Exact inner products and top-k lists, as the tasks of a neighbour search compute them."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHORTLISTS = "query_id long, vec_ids array<long>, scores array<double>"

# The scores that a task holds at a time.
_HELD_SCORES = 2**19


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        return cls(rows["id"].to_numpy(), as_matrix(rows["vector"], dimensions))

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.matrix[rows])


class Scored(NamedTuple):
    """Pairs of a query and a candidate, with their inner products."""

    query_ids: np.ndarray = np.empty(0, np.int64)
    vec_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    def take(self, rows: np.ndarray) -> "Scored":
        return Scored(*(column[rows] for column in self))

    def places(self) -> np.ndarray:
        """Each pair's place, from 0, among those of its query. They must be sorted by query."""
        return np.arange(len(self.scores)) - np.searchsorted(
            self.query_ids, self.query_ids
        )

    def as_shortlists(self) -> pa.RecordBatch:
        """One row per query, for pairs that are sorted by query."""
        query_ids, starts = np.unique(self.query_ids, return_index=True)
        offsets = np.append(starts, len(self.scores)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, values) for values in self[1:]]
        return pa.record_batch([query_ids, *lists], ["query_id", "vec_ids", "scores"])


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Lists of numbers as rows of doubles. Missing components are 0, and surplus ones are cut."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _top(parts: list[Scored], k: int) -> Scored:
    pairs = Scored(*map(np.concatenate, zip(*parts)))
    pairs = pairs.take(np.lexsort((pairs.vec_ids, -pairs.scores, pairs.query_ids)))
    is_new = np.ones(len(pairs.scores), bool)
    is_new[1:] = (np.diff(pairs.query_ids) != 0) | (np.diff(pairs.vec_ids) != 0)
    pairs = pairs.take(is_new)
    return pairs.take(pairs.places() < k)


def best(parts: Iterable[Scored], k: int) -> Scored:
    """Each query's k best distinct candidates, in order; ties go to the smaller id."""
    held, count = [Scored()], 0
    for part in parts:
        held.append(part)
        count += len(part.scores)
        if count > _HELD_SCORES:
            held, count = [_top(held, k)], 0
    return _top(held, k)


def contenders(queries: Vectors, rows: Vectors, k: int) -> Iterator[Scored]:
    """The exact scores of all rows that can be among a query's k best, its own row apart.

    A matrix product rules out the others. Its rounding depends on where a row stands, so the rest
    are summed again component by component: a pair then has one score wherever it is found.
    """
    if not len(rows.ids):
        return
    rounding = (
        4 * rows.matrix.shape[1] * np.finfo(float).eps * np.abs(rows.matrix).max()
    )
    bar_at = max(len(rows.ids) - k - 1, 0)
    step = max(_HELD_SCORES // len(rows.ids), 1)
    for start in range(0, len(queries.ids), step):
        some = queries.take(slice(start, start + step))
        rough = some.matrix @ rows.matrix.T
        bars = np.partition(rough, bar_at)[:, bar_at] - rounding * np.abs(
            some.matrix
        ).sum(axis=1)
        asking, found = np.nonzero(
            (rough >= bars[:, None]) & (some.ids[:, None] != rows.ids)
        )
        scores = np.zeros(len(found))
        for query_components, row_components in zip(some.matrix.T, rows.matrix.T):
            scores += query_components[asking] * row_components[found]
        yield Scored(some.ids[asking], rows.ids[found], scores)


def merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Each query's k best of all its shortlists, which stream past in bounded batches."""

    def ranked(pairs: Scored) -> pa.RecordBatch:
        ranks = (pairs.places() + 1).astype(np.int32)
        columns = [pairs.query_ids, ranks, pairs.vec_ids, pairs.scores]
        return pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = Scored()
        for batch in filter(len, batches):
            query_ids, vec_ids, scores = batch.columns
            arrived = Scored(
                np.repeat(query_ids.to_numpy(), vec_ids.value_lengths().to_numpy()),
                vec_ids.flatten().to_numpy(),
                scores.flatten().to_numpy(),
            )
            merged = best([unfinished, arrived], k)
            may_go_on = merged.query_ids == query_ids[-1].as_py()
            unfinished = merged.take(may_go_on)
            yield ranked(merged.take(~may_go_on))
        yield ranked(unfinished)

    by_query = shortlists.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double"
    )
