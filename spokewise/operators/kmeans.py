"""Assignment and update steps of Lloyd's k-means, for fits with fixed initial centres and tie-breaking.

Points are rows with an array column `vector`. Only the centres are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import typed_literal

Centres = Sequence[Sequence[float]]


def squared_distances(centres: Centres) -> Column:
    """Return the squared Euclidean distance from the row's vector to each centre."""

    def squared_distance_to(centre: Column) -> Column:
        squared_diffs = F.zip_with("vector", centre, lambda a, b: F.pow(a - b, 2))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        typed_literal(centres, "array<array<double>>"), squared_distance_to
    )


def nearest_centre_index(centres: Centres, tolerance: float = 0.0) -> Column:
    """Return the 1-based index of the first centre within `tolerance` of the minimum squared distance."""

    def argmin(distances: Column) -> Column:
        min_distance = F.array_min(distances)
        return F.array_position(
            F.transform(distances, lambda d: d - min_distance <= tolerance), True
        )

    return F.transform(F.array(squared_distances(centres)), argmin)[0]


def compute_cluster_means(
    points_df: DataFrame, cluster: Column
) -> dict[int, list[float]]:
    """Return the mean vector of each non-empty cluster, keyed by cluster id."""
    values_df = points_df.select(cluster.alias("cluster"), "vector")
    values_df = values_df.select(
        "cluster", F.posexplode("vector").alias("axis", "value")
    )
    means = {}
    for cluster_id, _, mean in sorted(
        values_df.groupBy("cluster", "axis").avg("value").collect()
    ):
        means.setdefault(cluster_id, []).append(mean)
    return means
