"""Connected components over 64-bit node ids, computed by graph contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.frames import salted_join
from spokewise.session import add_package_to_worker_path
from spokewise.sources.scratch import checkpoint_rows

# Number of edges that one task merges in memory, at about 100 bytes per edge.
MAX_EDGES_PER_TASK = 1_000_000


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def iter_star_batches(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], task_edges: int = MAX_EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Reduce an edge stream to star edges (`a`, `b`), buffering about `task_edges` at a time."""
    buffer, num_buffered = [], 0
    for a, b in edges:
        if len(a):
            buffer.append((a, b))
            num_buffered += len(a)
        if num_buffered > task_edges:
            yield pa.record_batch(
                list(compute_star_edges(*np.hstack(buffer))), ["a", "b"]
            )
            buffer, num_buffered = [], 0
    if buffer:
        yield pa.record_batch(list(compute_star_edges(*np.hstack(buffer))), ["a", "b"])


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction round and return the node labels and the edges between labels.

    Each node's label is the node with the lowest seeded hash among itself and its neighbours.
    """
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    min_hash_node = F.min_by("choice", F.xxhash64(F.lit(seed), "choice"))
    labels = checkpoint_rows(
        candidates.groupBy("node").agg(min_hash_node.alias("component"))
    )
    edges_with_label_a = salted_join(
        edges, labels.toDF("a", "label_a"), "a", spread_by="b"
    )
    labelled_edges = salted_join(
        checkpoint_rows(edges_with_label_a),
        labels.toDF("b", "label_b"),
        "b",
        spread_by="a",
    )
    contracted_edges = labelled_edges.filter("label_a != label_b").select(
        F.least("label_a", "label_b").alias("a"),
        F.greatest("label_a", "label_b").alias("b"),
    )
    return labels, checkpoint_rows(contracted_edges.distinct())


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with `component`, a representative node id.

    A node missing from the result is its own label. Each round contracts a constant fraction of the
    nodes (Łącki et al., 2018), so the number of rounds is logarithmic in the graph size, even for
    long chains. Once at most `task_edges` edges remain, they are merged in memory.
    """
    add_package_to_worker_path(edges.sparkSession)
    edges = checkpoint_rows(edges.select("a", "b"))
    labels_by_round = []
    while edges.count() > task_edges:
        labels, edges = _contract_graph(edges, seed=len(labels_by_round))
        labels_by_round.append(labels)

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = (
            (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
        )
        return iter_star_batches(endpoints, task_edges)

    labels = (
        edges.coalesce(1)
        .mapInArrow(merge_edges, "a long, b long")
        .toDF("node", "component")
    )
    for round_labels in reversed(labels_by_round):
        label_mapping = labels.toDF("component", "merged_into")
        joined_df = salted_join(
            round_labels, label_mapping, "component", spread_by="node", how="left"
        )
        labels = joined_df.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return checkpoint_rows(labels)
