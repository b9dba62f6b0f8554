"""Connected components by iterative graph contraction."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.scratch import checkpoint_rows


def _find_partition_roots(edges_df: DataFrame) -> DataFrame:
    """Run union-find per partition, mapping each node to the smallest node in its local component."""

    def union_find(batches):
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        if parents:
            yield pd.DataFrame(
                [(node, find_root(node)) for node in parents], columns=["node", "root"]
            )

    return edges_df.select("a", "b").mapInPandas(union_find, "node string, root string")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the smallest connected node.

    Each partition contracts its own edges. When partitions assign different roots to a node, those
    roots become the edges of a smaller graph, and the process repeats until convergence.
    Co-locating adjacent edges in the input partitions reduces the number of iterations.
    """
    label_dfs = []
    while True:
        roots_df = checkpoint_rows(_find_partition_roots(edges_df))
        label_dfs.append(roots_df.groupBy("node").agg(F.min("root").alias("component")))
        conflicts_df = roots_df.join(label_dfs[-1], "node").where("root != component")
        if conflicts_df.isEmpty():
            break
        bidirectional_df = conflicts_df.selectExpr(
            "stack(2, root, component, component, root) AS (a, b)"
        )
        edges_df = bidirectional_df.distinct().repartitionByRange("a", "b")

    labels_df = label_dfs.pop()
    for previous_labels_df in reversed(label_dfs):
        merged_df = previous_labels_df.join(
            labels_df.toDF("component", "merged_into"), "component", "left"
        )
        labels_df = merged_df.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels_df
