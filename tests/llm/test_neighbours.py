"""Tests for nearest neighbour search: recall against brute force, scores, ties and edge cases."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm.forest import Forest
from spokewise.llm.neighbours import NeighbourIndex, SearchConfig
from spokewise.llm.queries import nearest_neighbours
from tests.compare import values
from tests.llm.corpus import read_stored_rows


def table(spark, rows: list[tuple]):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def search_neighbours(spark, rows: list[tuple], config: SearchConfig = SearchConfig()):
    vectors_df = table(spark, rows)
    return NeighbourIndex(vectors_df, config).search(
        vectors_df.filter("vec_id % 20 = 0")
    )


def validate_and_compute_recall(result_df, vectors: np.ndarray) -> float:
    """Assert that ranks, scores and ordering are exact, then return recall against brute force."""
    neighbours_by_query = defaultdict(list)
    for query_id, *neighbour in values(
        result_df, "query_id", "rank", "vec_id", "score"
    ):
        neighbours_by_query[query_id].append(neighbour)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = []
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -inf
        ranked_ids = np.argsort(-scores, kind="stable")
        retrieved_ids = ranked_ids[
            np.isin(ranked_ids, [vec_id for _, vec_id, _ in neighbours])
        ]
        assert neighbours == [
            [rank, retrieved_ids[rank - 1], scores[retrieved_ids[rank - 1]]]
            for rank in range(1, 21)
        ]
        hits += np.isin(ranked_ids[:20], retrieved_ids).tolist()
    return np.mean(hits)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_stored_rows(sample_dir, "embeddings")]
    )
    assert (
        validate_and_compute_recall(nearest_neighbours(spark, sample_dir), vectors)
        >= 0.9
    )


@pytest.mark.usefixtures("many_partitions")
def test_recall_with_varying_norms_skewed_data_and_small_tasks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 24)) * rng.lognormal(0, 0.5, (6_000, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 1e-4, vectors[1::9].shape)
    vectors = vectors.astype(np.float32)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    try:
        config = SearchConfig(trees=4, sample_rows=500, trial_queries=100, task_rows=80)
        assert (
            validate_and_compute_recall(
                search_neighbours(spark, list(enumerate(vectors)), config), vectors
            )
            >= 0.9
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_probe_order_starts_with_query_leaves_and_covers_all_leaves():
    vectors = np.random.default_rng(2).normal(size=(512, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.fit(vectors, 1.0, trees=3, depth=4, seed=0)
    leaves = forest.leaves_of(vectors)
    probe_order = list(forest.leaves_by_promise(5 * vectors[0]))
    assert set(np.bincount(leaves.ravel())) == {32}
    assert probe_order[:3] == leaves[0].tolist() and sorted(probe_order) == list(
        range(48)
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    rows += [
        (None, [9.0, 9.0]),
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [1.0, 1.0]),
        (5, [2.0, 2.0]),
    ]
    rows += [(4, [3.0]), (-3, [-1.0, 0.0, 7.0])]
    result_df = search_neighbours(spark, rows)
    assert values(result_df, *result_df.columns) == [
        (0, 1, 4, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, -3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    assert search_neighbours(spark, rows).count() == 0


def test_extra_columns_do_not_affect_search(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])]).selectExpr(
        "*", "0 AS id", "'' AS vector"
    )
    result_df = NeighbourIndex(vectors_df).search(
        vectors_df.selectExpr("*", "1 AS leaves", "1 AS score")
    )
    assert values(result_df, *result_df.columns) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
