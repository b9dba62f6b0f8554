"""Approximate nearest neighbour search by inner product, using a random projection forest.

The trees are fitted on a bounded sample and broadcast, and every row is assigned to one leaf per
tree. A query traverses all trees with a single priority queue to select the leaves to probe. Queries
and rows are cogrouped by block, a range of adjacent leaves, and the candidates are reranked exactly.

The number of probes is tuned empirically: a bounded sample of queries is answered by brute force,
and the search probes as many leaves as that sample needed to reach the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.forest import Forest
from spokewise.llm.reranking import (
    SHORTLIST_SCHEMA,
    Vectors,
    as_matrix,
    select_top_k,
    score_candidates,
    merge_shortlists,
)
from spokewise.llm.workers import make_arrow_udf
from spokewise.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)

# Maximum number of values in the sample or the forest, since both are held in driver memory.
MAX_IN_MEMORY_VALUES = 2**24
_SAMPLE_ROWS_PER_LEAF = 4


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for building and searching an index.

    Attributes:
        neighbours: Number of neighbours to return per query.
        recall: Target fraction of true neighbours that the search is tuned to find.
        trees: Number of trees. More trees need fewer candidates, but each adds a copy of the rows
            to the shuffle.
        leaf_rows: Minimum rows per leaf. Leaves are larger if the sample size limits tree depth.
        sample_rows: Maximum number of rows used to fit the trees.
        trial_queries: Maximum number of queries answered by brute force to tune the search.
        task_rows: Approximate maximum number of rows, and of queries, reranked together.
    """

    neighbours: int = 20
    recall: float = 0.96
    trees: int = 8
    leaf_rows: int = 128
    sample_rows: int = 32_768
    trial_queries: int = 256
    task_rows: int = 8_192
    seed: int = 0

    def __post_init__(self):
        sizes = (self.leaf_rows, self.sample_rows, self.trial_queries, self.task_rows)
        if min(self.neighbours, self.trees, *sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "the counts must be positive, and recall above 0 and at most 1"
            )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one finite, non-zero `vector` per non-null `id`."""
    df = df.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_finite = F.forall("vector", lambda x: F.abs(x) < inf)
    valid_df = df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(
    df: DataFrame, count: int, max_rows: int, dimensions: int
) -> Vectors:
    """Sample at most `max_rows` of the `count` rows, choosing those with the smallest id hashes."""
    max_rows = min(max_rows, MAX_IN_MEMORY_VALUES // dimensions)
    id_hash = F.xxhash64("id") / 2.0**64 + 0.5
    sample = df.filter(id_hash * count < 1.1 * max_rows + 20).select(
        "id", "vector", id_hash.alias("draw")
    )
    return Vectors.of(sample.toArrow().sort_by("draw")[:max_rows], dimensions)


def _group_rows_by_leaf(
    leaves: np.ndarray, row_indices: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(unique_leaves.tolist(), np.split(row_indices[order], starts[1:])))


class NeighbourIndex:
    """A random projection forest index over a vector table, stored in the shared checkpoint folder.

    Rows are excluded if their id or vector is null, or if the vector is empty, all zero or contains
    a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors
    of different lengths are zero-padded. Searching an empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        config: SearchConfig = SearchConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        self._settings = config
        self._columns = (id_column, vector_column)
        self._spark = vectors.sparkSession
        # Ties are broken by smallest id, so only the first k + 1 copies of a vector are needed.
        duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        df = _select_valid_vectors(vectors, *self._columns).withColumn(
            "copy", duplicate_rank
        )
        df = checkpoint_rows(
            df.filter(F.col("copy") <= config.neighbours + 1).drop("copy")
        )
        self._forest = forest = self._spark.sparkContext.broadcast(self._fitted(df))

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            leaves = forest.value.leaves_of(as_matrix(vectors, forest.value.dimensions))
            return pa.array(list(leaves), pa.list_(pa.int32()))

        leaves = make_arrow_udf(assign_leaves, "array<int>")("vector")
        self._rows = checkpoint_rows(df.withColumn("leaves", leaves))
        sizes = (
            self._rows.selectExpr("explode(leaves) AS leaf")
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        self._leaf_sizes = np.zeros(forest.value.cuts.size, np.int64)
        self._leaf_sizes[sizes["leaf"].to_numpy()] = sizes["count"].to_numpy()

    def _fitted(self, df: DataFrame) -> Forest:
        config = self._settings
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        count, dimensions, squared_norm = df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        dimensions = dimensions or 1
        max_norm = (squared_norm or 1.0) ** 0.5
        sample = _sample_vectors(df, count, config.sample_rows, dimensions).matrix
        max_leaves = min(
            count / config.leaf_rows,
            len(sample) / _SAMPLE_ROWS_PER_LEAF,
            MAX_IN_MEMORY_VALUES / (config.trees * dimensions),
        )
        return Forest.fit(
            sample, max_norm, config.trees, int(log2(max(max_leaves, 1))), config.seed
        )

    def _brute_force(self, queries: Vectors) -> DataFrame:
        k = self._settings.neighbours
        dimensions = queries.matrix.shape[1]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (Vectors.of(batch, dimensions) for batch in batches)
            scored = (
                pairs
                for chunk in chunks
                for pairs in score_candidates(queries, chunk, k)
            )
            yield select_top_k(scored, k).as_shortlists()

        return merge_shortlists(
            self._rows.select("id", "vector").mapInArrow(scan, SHORTLIST_SCHEMA), k
        )

    def _leaves_needed(self, queries: DataFrame) -> int:
        """Return the number of leaves a sample of queries must probe to reach the target recall."""
        forest = self._forest.value
        config = self._settings
        sample = _sample_vectors(
            queries, queries.count(), config.trial_queries, forest.dimensions
        )
        ground_truth = self._brute_force(sample).selectExpr("query_id", "vec_id AS id")
        ground_truth = (
            self._rows.join(F.broadcast(ground_truth), "id")
            .select("query_id", "leaves")
            .toArrow()
        )
        if not len(ground_truth):
            return 1
        query_ids = ground_truth["query_id"].to_numpy()
        neighbour_leaves = as_matrix(ground_truth["leaves"], config.trees).astype(int)

        hit_ranks = []
        for query_id, query in zip(*sample):
            leaves = neighbour_leaves[query_ids == query_id]
            neighbours_by_leaf = _group_rows_by_leaf(
                leaves.ravel(), np.arange(leaves.size) // config.trees
            )
            first_hits = {}
            for rank, leaf in enumerate(forest.leaves_by_promise(query), start=1):
                for neighbour in neighbours_by_leaf.get(leaf, ()):
                    first_hits.setdefault(neighbour, rank)
                if len(first_hits) == len(leaves):
                    break
            hit_ranks += first_hits.values()
        num_probes = int(np.quantile(hit_ranks, config.recall, method="higher"))
        recall = np.mean(np.array(hit_ranks) <= num_probes)
        log.info(
            "%d of %d leaves give a recall of %.3f",
            num_probes,
            forest.cuts.size,
            recall,
        )
        return num_probes

    def _chosen_leaves(self, num_probes: int) -> Column:
        """Select each query's top `num_probes` leaves, plus any needed to ensure a full result."""
        forest = self._forest
        num_trees = self._settings.trees
        leaf_sizes = self._spark.sparkContext.broadcast(self._leaf_sizes.tolist())
        min_candidates = min(
            self._settings.neighbours + 1, self._leaf_sizes.sum() // num_trees
        )

        def select_query_leaves(query: np.ndarray) -> list[int]:
            selected = []
            rows_by_tree = [0] * num_trees
            tree_width = forest.value.leaves_per_tree
            for leaf in forest.value.leaves_by_promise(query):
                selected.append(leaf)
                rows_by_tree[leaf // tree_width] += leaf_sizes.value[leaf]
                if len(selected) >= num_probes and max(rows_by_tree) >= min_candidates:
                    break
            return selected

        def select_leaves(vectors: pa.Array) -> pa.Array:
            queries = as_matrix(vectors, forest.value.dimensions)
            return pa.array(
                list(map(select_query_leaves, queries)), pa.list_(pa.int32())
            )

        return make_arrow_udf(select_leaves, "array<int>", slice_bytes=2**18)("vector")

    def _meetings(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add cogroup keys that pair each query with every row in its leaves, once per leaf.

        Skewed blocks are salted on both sides: rows by `piece` and queries by `lane`. Each side is
        replicated across the other side's salt values.
        """
        task_rows = self._settings.task_rows
        shift = int(log2(max(task_rows / max(self._leaf_sizes.mean(), 1), 1)))

        def get_block(leaf: Column) -> Column:
            return F.shiftright(leaf, shift)

        blocks = F.array_distinct(F.transform("leaves", get_block))
        probes = queries.withColumn("block", F.explode(blocks))
        query_buckets = F.ceil(F.count("*") / task_rows)
        grid = probes.groupBy("block").agg(query_buckets.alias("lanes")).toArrow()
        sizes = np.bincount(np.arange(len(self._leaf_sizes)) >> shift, self._leaf_sizes)
        row_buckets = np.maximum(
            np.round(sizes[grid["block"].to_numpy()] / task_rows), 1
        ).astype(int)
        grid = F.broadcast(
            self._spark.createDataFrame(grid.append_column("pieces", [row_buckets]))
        )

        def add_salt(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
            salt = F.pmod(F.xxhash64("id"), f"{salt_column}s")
            replica = F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1))
            df = (
                df.join(grid, "block")
                .withColumn(salt_column, salt)
                .withColumn(replica_column, replica)
            )
            return df.drop("pieces", "lanes")

        rows = self._rows.select("id", "vector", F.explode("leaves").alias("leaf"))
        rows = rows.withColumn("block", get_block(F.col("leaf")))
        block_leaves = F.filter(
            "leaves", lambda leaf: get_block(leaf) == F.col("block")
        )
        probes = probes.withColumn("leaves", block_leaves)
        return add_salt(rows, "piece", "lane"), add_salt(probes, "lane", "piece")

    def search(self, queries: DataFrame) -> DataFrame:
        """Return approximate nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

        Queries use the same columns and validation rules as the indexed table. The score is the
        exact inner product in double precision, and ties are broken by smallest id. A query never
        matches its own id, and returns all other rows if there are fewer than requested.
        """
        k = self._settings.neighbours
        dimensions = self._forest.value.dimensions

        def rerank(rows: pa.Table, probes: pa.Table) -> pa.Table:
            candidates = Vectors.of(rows, dimensions)
            query_vectors = Vectors.of(probes, dimensions)
            rows_by_leaf = _group_rows_by_leaf(
                rows["leaf"].to_numpy(), np.arange(len(rows))
            )
            probed_leaves = probes["leaves"].combine_chunks()
            queries_by_leaf = _group_rows_by_leaf(
                probed_leaves.flatten().to_numpy(),
                pc.list_parent_indices(probed_leaves).to_numpy(),
            )
            scored = (
                pairs
                for leaf in queries_by_leaf.keys() & rows_by_leaf.keys()
                for pairs in score_candidates(
                    query_vectors.take(queries_by_leaf[leaf]),
                    candidates.take(rows_by_leaf[leaf]),
                    k,
                )
            )
            return pa.Table.from_batches([select_top_k(scored, k).as_shortlists()])

        queries = checkpoint_rows(_select_valid_vectors(queries, *self._columns))
        leaves = self._chosen_leaves(self._leaves_needed(queries))
        rows, probes = self._meetings(
            checkpoint_rows(queries.withColumn("leaves", leaves))
        )
        group_keys = ("block", "piece", "lane")
        cogrouped = rows.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
        return merge_shortlists(cogrouped.applyInArrow(rerank, SHORTLIST_SCHEMA), k)
