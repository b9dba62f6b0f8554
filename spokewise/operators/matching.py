"""Distributed greedy one-to-one point matching that gives the same result as a sequential scan."""

from functools import reduce
from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.geo import AXES, grid_cell
from spokewise.operators.components import connected_components
from spokewise.operators.joins import broadcast_if_small, spread
from spokewise.operators.nearest_chain import match_by_nearest_chain
from spokewise.operators.running import RANGE_COL, partition_by_range, with_offset
from spokewise.operators.spatial import (
    compute_grid_stats,
    join_adjacent_cells,
    pairs_within,
)
from spokewise.session import add_package_to_worker_path
from spokewise.sources.scratch import checkpoint_rows

_MATCH_ORDER = ("distance_m", "left_id", "right_id")
_MATCH_SCHEMA = "distance_m bigint, left_id string, right_id string"

# Maximum number of points in a region matched by a single task. Does not affect the result.
REGION_POINTS = 32_768
# The initial search radius is the largest at which no grid cell exceeds this many distinct positions.
MAX_POSITIONS_PER_CELL = 128
# Long sequences are generated in chunks of this size to distribute them across tasks.
_CHUNK_SIZE = 4096
# Width, in search radii, of the areas used to co-locate candidate pairs.
_AREA_IN_RADII = 4


def _resolve_matches_within_ranges(candidates_df: DataFrame) -> DataFrame:
    """Return the matches that each range partition can resolve independently of the others.

    Each range is scanned in order. If either endpoint of a candidate could have been matched by an
    earlier candidate in another range, it is deferred, as are all later candidates of both endpoints.
    """

    def match_partition(batches):
        matched_ids, deferred_ids = set(), set()
        for batch in batches:
            match_mask = []
            for left_id, right_id, is_local in zip(
                batch.left_id, batch.right_id, batch.is_local
            ):
                endpoints = (left_id, right_id)
                is_available = matched_ids.isdisjoint(endpoints)
                match_mask.append(
                    is_available and is_local and deferred_ids.isdisjoint(endpoints)
                )
                if is_available:
                    (matched_ids if match_mask[-1] else deferred_ids).update(endpoints)
            yield batch[pd.Series(match_mask, index=batch.index, dtype=bool)].drop(
                columns="is_local"
            )

    def is_endpoint_local(id_col: str) -> Column:
        running_window = Window.partitionBy(id_col).orderBy(*_MATCH_ORDER)
        return F.min(RANGE_COL).over(running_window) == F.max(RANGE_COL).over(
            running_window
        )

    is_local = is_endpoint_local("left_id") & is_endpoint_local("right_id")
    partitioned_df = candidates_df.withColumn("is_local", is_local).repartition(
        RANGE_COL
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*_MATCH_ORDER).select(
        *_MATCH_ORDER, "is_local"
    )
    return partitioned_df.mapInPandas(
        match_partition, partitioned_df.drop("is_local").schema
    )


def find_greedy_matches(candidates_df: DataFrame) -> DataFrame:
    """Return the candidate pairs that share no endpoint with an earlier match.

    Candidates are ordered by `distance_m`, `left_id` and `right_id`; left and right ids must be
    disjoint. Each pass resolves at least the candidates ranked first for both endpoints. Passes
    alternate between range partitioning by `area`, which resolves most candidates at once, and by
    match order alone, which makes progress on areas too large for a single range.
    """
    match_dfs = [candidates_df.select(*_MATCH_ORDER).limit(0)]
    range_keys = cycle([("area", *_MATCH_ORDER), _MATCH_ORDER])
    while not (
        candidates_df := partition_by_range(candidates_df, *next(range_keys))
    ).isEmpty():
        match_dfs.append(checkpoint_rows(_resolve_matches_within_ranges(candidates_df)))
        for id_col in ("left_id", "right_id"):
            candidates_df = candidates_df.join(
                match_dfs[-1].select(id_col), id_col, "left_anti"
            )
    return reduce(DataFrame.unionByName, match_dfs)


def _find_candidate_pairs(points_df: DataFrame, radius_m: int) -> DataFrame:
    """Generate candidate pairs within the radius, pruning those that can never match.

    Points at the same position form a site and are matched in `number` order. The nth point of a
    site can therefore only match near the nth point of another, offset by at most the number of
    points in competing sites that are at least as close. This avoids cross joining two large sites.
    """
    sites_df = points_df.groupBy("is_left", "point").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )

    def count_competing_points(side: str, other_side: str) -> Column:
        distance_window = Window.partitionBy(f"{side}_first").orderBy("distance_m")
        return F.sum(f"{other_side}_size").over(distance_window) - F.col(
            f"{other_side}_size"
        )

    def explode_sequence(start: str, stop: str, step: int = 1) -> Column:
        return F.expr(f"explode(sequence({start}, {stop}, {step}))")

    pairs_df = (
        pairs_within(sites_df.where("is_left"), sites_df.where("NOT is_left"), radius_m)
        .withColumn("area", grid_cell("left_point", _AREA_IN_RADII * (radius_m + 1.0)))
        .withColumns(
            {
                "lead": count_competing_points("left", "right"),
                "lag": count_competing_points("right", "left"),
            }
        )
        .withColumn("last_n", F.expr("least(left_size, right_size + lead) - 1"))
        .withColumn("chunk", explode_sequence("0", "last_n", _CHUNK_SIZE))
        .repartition("left_first", "right_first", "chunk")
        .withColumn(
            "n", explode_sequence("chunk", f"least(chunk + {_CHUNK_SIZE - 1}, last_n)")
        )
        .withColumn(
            "partner",
            explode_sequence("greatest(n - lead, 0)", "least(n + lag, right_size - 1)"),
        )
    )
    left_df = points_df.where("is_left").selectExpr(
        "number AS left_number", "id AS left_id"
    )
    right_df = points_df.where("NOT is_left").selectExpr(
        "number AS right_number", "id AS right_id"
    )
    return (
        pairs_df.join(left_df, F.expr("left_number = left_first + n"))
        .join(right_df, F.expr("right_number = right_first + partner"))
        .select(*_MATCH_ORDER, "area")
    )


def _assign_regions(points_df: DataFrame, max_distance_m: int) -> DataFrame:
    """Keep points that may have a match and assign each a `region` that no candidate pair crosses."""
    points_df = points_df.withColumn("cell", grid_cell("point", max_distance_m + 1.0))
    cells_df = checkpoint_rows(
        points_df.groupBy("is_left", "cell").agg(F.min("id").alias("node"))
    )
    edges_df = join_adjacent_cells(
        cells_df.where("is_left").selectExpr("cell", "node AS a"),
        cells_df.where("NOT is_left").selectExpr("cell", "node AS b"),
    )
    regions_df = cells_df.join(
        connected_components(edges_df.repartitionByRange("cell")), "node"
    )
    regions_df = checkpoint_rows(
        regions_df.selectExpr("is_left", "cell.*", "component AS region")
    )
    assigned_df = points_df.select("*", "cell.*").join(
        broadcast_if_small(regions_df), ["is_left", *AXES]
    )
    return assigned_df.select("id", "point", "is_left", "region")


def _match_small_regions(
    points_df: DataFrame, max_distance_m: int
) -> tuple[DataFrame, DataFrame]:
    """Match regions that fit in one task. Return their matches and the points of the larger regions."""

    def match_region(region_pdf: pd.DataFrame) -> pd.DataFrame:
        return match_by_nearest_chain(region_pdf, max_distance_m)

    region_sizes_df = broadcast_if_small(
        checkpoint_rows(points_df.groupBy("region").count())
    )
    points_df = checkpoint_rows(points_df.join(region_sizes_df, "region"))
    is_small = F.col("count") <= REGION_POINTS
    small_regions_df = spread(
        points_df.where(is_small).select("region", "id", "is_left", "point.*"), "region"
    )
    matches_df = small_regions_df.groupBy("region").applyInPandas(
        match_region, _MATCH_SCHEMA
    )
    return matches_df, points_df.where(~is_small).drop("count")


def _choose_search_radii(points_df: DataFrame, max_distance_m: int) -> list[int]:
    radii = [
        max_distance_m >> shift for shift in range(max_distance_m.bit_length() + 1)
    ]
    grid_stats = compute_grid_stats(
        points_df.select("point").distinct(), [radius + 1.0 for radius in radii]
    )
    radii = radii[
        : 1 + sum(stats.fullest > MAX_POSITIONS_PER_CELL for stats in grid_stats)
    ]
    if (
        not points_df.groupBy("point")
        .count()
        .where(F.col("count") > MAX_POSITIONS_PER_CELL)
        .isEmpty()
    ):
        radii.append(0)
    return sorted(set(radii))


def match_nearest(points_df: DataFrame, max_distance_m: int) -> DataFrame:
    """Match left points to right points, nearest pairs first, using each point at most once.

    Expects `id`, `point` and `is_left`; returns `distance_m`, `left_id` and `right_id`. Independent
    regions are matched in parallel, and those that fit in one task skip candidate pair generation.

    Larger regions are split across tasks. Dense regions start with a small search radius, which is
    doubled for the remaining unmatched points until they also fit in one task.
    Large groups of points at the same position are matched first, with a radius of zero.
    """
    add_package_to_worker_path(points_df.sparkSession)
    region_matches_df, points_df = _match_small_regions(
        _assign_regions(points_df, max_distance_m), max_distance_m
    )
    if points_df.isEmpty():
        return region_matches_df

    match_dfs = [region_matches_df]
    points_df = checkpoint_rows(
        with_offset(points_df, "number", F.lit(1), ["is_left"], ["point", "id"])
    )
    for radius in _choose_search_radii(points_df, max_distance_m):
        match_dfs.append(find_greedy_matches(_find_candidate_pairs(points_df, radius)))
        if radius < max_distance_m:
            matched_ids_df = match_dfs[-1].select(
                F.explode(F.array("left_id", "right_id")).alias("id")
            )
            unmatched_df = points_df.join(matched_ids_df, "id", "left_anti")
            region_matches_df, points_df = _match_small_regions(
                unmatched_df, max_distance_m
            )
            match_dfs.append(region_matches_df)
            if points_df.isEmpty():
                break
    return reduce(DataFrame.unionByName, match_dfs)
