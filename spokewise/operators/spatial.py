"""Exact spatial searches over points on the globe that avoid a cross join.

A point set is a DataFrame with a unique `id` and a `point` built by `geo.cartesian_point`.
Searches traverse a grid hierarchy from coarse to fine. Each occupied cell is summarised by its
bounding box and its minimum-id point, and is expanded only if that summary is inconclusive.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import typed_literal
from spokewise.functions.geo import AXES, arc_length, distance_m, grid_cell
from spokewise.operators.running import top_n_per_key
from spokewise.sources.scratch import checkpoint_rows

# Each grid level is this many times finer along every axis than the previous one.
_REFINEMENT_FACTOR = 4.0
# Cell sizes in metres, from more than the Earth's radius down to under two centimetres.
_GLOBAL_CELL_SIZES = [_REFINEMENT_FACTOR**power for power in range(12, -4, -1)]
# A search starts on the finest grid that has at most this many occupied cells.
START_CELLS = 128
# A search switches to individual points once no cell holds more than this many.
LEAF_POINTS = 32
# Levels with at most this many rows (about 20 MB) are broadcast. Larger ones are shuffled.
_MAX_BROADCAST_ROWS = 100_000


class GridStats(NamedTuple):
    """Occupancy statistics of a point set for one cell size."""

    side: float
    cells: int
    fullest: int
    points: int


def compute_grid_stats(
    points: DataFrame, cell_sizes: Sequence[float]
) -> list[GridStats]:
    """Return occupancy statistics per cell size, coarsest first; empty if there are no points."""
    points_by_size = points.select(
        "point", F.explode(typed_literal(cell_sizes, "array<double>")).alias("side")
    )
    cell_counts = points_by_size.groupBy(
        "side", grid_cell("point", F.col("side"))
    ).count()
    grid_stats = cell_counts.groupBy("side").agg(
        F.count("*"), F.max("count"), F.sum("count")
    )
    return sorted((GridStats(*row) for row in grid_stats.collect()), reverse=True)


def _build_tree_levels(
    points: DataFrame, grids: Sequence[GridStats]
) -> list[DataFrame]:
    """Build a (`parent` cell, `node`) DataFrame per required grid, plus a leaf level of points."""
    point, parent = F.col("point"), F.lit(None)
    bbox_min = F.struct(*[F.min(point[axis]).alias(axis) for axis in AXES])
    bbox_max = F.struct(*[F.max(point[axis]).alias(axis) for axis in AXES])
    point_record = F.struct("id", *points.drop("id").columns)

    def build_level(df: DataFrame, row_count: int) -> DataFrame:
        nodes = df.select(
            "parent", F.struct("cell", "least", "low", "high").alias("node")
        )
        return nodes.hint("broadcast" if row_count <= _MAX_BROADCAST_ROWS else "merge")

    levels = []
    for grid in grids:
        cell = grid_cell(point, grid.side)
        cells = points.groupBy(parent.alias("parent"), cell.alias("cell")).agg(
            F.min(point_record).alias("least"),
            bbox_min.alias("low"),
            bbox_max.alias("high"),
        )
        levels.append(build_level(cells, grid.cells))
        parent = cell
        if grid.fullest <= LEAF_POINTS:
            break
    leaf_columns = {
        "parent": parent,
        "cell": parent,
        "least": point_record,
        "low": point,
        "high": point,
    }
    return [*levels, build_level(points.withColumns(leaf_columns), grids[0].points)]


def _min_box_distance_m(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return a lower bound on `distance_m` between points in two bounding boxes."""
    gaps = [
        F.greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], F.lit(0.0))
        for axis in AXES
    ]
    return F.floor(arc_length(gaps) + 0.5)


def _explode_neighbour_cells(
    df: DataFrame, cell: Column, offsets: Sequence[tuple]
) -> DataFrame:
    """Replicate each row once per offset, shifting `cell` by that offset."""
    exploded = df.withColumn(
        "_move", F.explode(typed_literal(offsets, "array<array<bigint>>"))
    )
    shifted_coords = [
        (cell[axis] + F.col("_move")[i]).alias(axis) for i, axis in enumerate(AXES)
    ]
    return exploded.withColumn("cell", F.struct(*shifted_coords)).drop("_move")


def nearest(origins: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Find each origin's `k` nearest targets at any distance, breaking ties by target id.

    Returns `id`, `place`, `distance_m` and the `target` row as a struct. A cell is pruned once `k`
    candidates rank ahead of its lower bound, so each origin keeps only a few cells per level.
    """
    targets = checkpoint_rows(
        top_n_per_key(targets, ["point"], ["id"], k).drop("place")
    )
    grids = compute_grid_stats(targets, _GLOBAL_CELL_SIZES) or [
        GridStats(_GLOBAL_CELL_SIZES[0], 0, 0, 0)
    ]
    start_level = max(
        (i for i, grid in enumerate(grids) if grid.cells <= START_CELLS), default=0
    )
    top_level, *finer_levels = _build_tree_levels(targets, grids[start_level:])

    point, node = F.col("point"), F.col("node")
    candidate = F.struct(
        distance_m(point, node.least.point).alias("distance_m"), "node.least.id"
    )
    min_distance = _min_box_distance_m(point, point, node.low, node.high)
    lower_bound = F.struct(min_distance.alias("distance_m"), "node.least.id")
    candidate_window = Window.partitionBy("id").orderBy("known")
    kth_candidate = F.nth_value("known", k).over(
        candidate_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )

    top_nodes = top_level.agg(F.collect_list("node")).scalar()
    frontier = origins.select("id", "point", top_nodes.alias("nodes"))
    frontier = frontier.select("id", "point", F.explode("nodes").alias("node"))
    for level in finer_levels:
        frontier = (
            frontier.withColumn("known", candidate)
            .withColumn("to_beat", kth_candidate)
            .filter(F.isnull("to_beat") | (lower_bound <= F.col("to_beat")))
            .select("id", "point", node.cell.alias("parent"))
            .join(level, "parent")
        )
    neighbours = frontier.select(
        "id", node.least.alias("target"), candidate.distance_m.alias("distance_m")
    )
    return top_n_per_key(neighbours, ["id"], ["distance_m", "target.id"], k)


def join_adjacent_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join rows whose `cell` is the same or adjacent, including diagonally."""
    neighbour_offsets = list(product((-1, 0, 1), repeat=3))
    return left.join(
        _explode_neighbour_cells(right, F.col("cell"), neighbour_offsets).hint("merge"),
        "cell",
    )


def pairs_within(left: DataFrame, right: DataFrame, radius_m: int) -> DataFrame:
    """Return the pairs of rows at most `radius_m` apart, with their `distance_m`.

    Input columns are prefixed with `left_` and `right_`.
    """

    def prefix_and_assign_cells(df: DataFrame, prefix: str) -> DataFrame:
        prefixed = df.toDF(*[f"{prefix}_{name}" for name in df.columns])
        return prefixed.withColumn("cell", grid_cell(f"{prefix}_point", radius_m + 1.0))

    return (
        join_adjacent_cells(
            prefix_and_assign_cells(left, "left"),
            prefix_and_assign_cells(right, "right"),
        )
        .withColumn("distance_m", distance_m("left_point", "right_point"))
        .filter(F.col("distance_m") <= radius_m)
        .drop("cell")
    )


def clique_cell_size(radius_m: int) -> float:
    """Return a cell size at which all points in a cell are within `radius_m` of each other."""
    return (radius_m + 0.5) / 1.75


def find_linked_cliques(points: DataFrame, radius_m: int) -> DataFrame:
    """Find pairs of `clique_cell_size` cells linked by two points at most `radius_m` apart.

    Returns `a` and `b`, the minimum ids of the two cells, and the `cell` of the first. A cell has
    at most 124 neighbours at any density, and a pair is expanded only until one link is found.
    """
    cell_sizes = [
        clique_cell_size(radius_m) / _REFINEMENT_FACTOR**depth for depth in range(8)
    ]
    top_level, *finer_levels = _build_tree_levels(
        points,
        compute_grid_stats(points, cell_sizes) or [GridStats(cell_sizes[0], 0, 0, 0)],
    )

    left, right = F.col("left"), F.col("right")
    is_link = distance_m(left.least.point, right.least.point) <= radius_m
    is_candidate = (
        _min_box_distance_m(left.low, left.high, right.low, right.high) <= radius_m
    )

    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    left_nodes = _explode_neighbour_cells(
        top_level.selectExpr("node AS left"), left.cell, forward_offsets
    )
    pairs = left_nodes.join(top_level.selectExpr("node AS right", "node.cell"), "cell")
    pairs = pairs.withColumns(
        {"a": left.least.id, "b": right.least.id, "cell": left.cell}
    )
    links = []
    for level in finer_levels:
        pairs = checkpoint_rows(pairs.filter(is_candidate))
        links.append(pairs.filter(is_link).select("a", "b", "cell").distinct())
        pairs = pairs.join(links[-1], ["a", "b"], "left_anti")
        for side in ("left", "right"):
            expanded = pairs.join(level, F.col(side).cell == F.col("parent"))
            pairs = expanded.withColumn(side, F.col("node")).drop("parent", "node")
    links.append(pairs.filter(is_link).select("a", "b", "cell").distinct())
    return reduce(DataFrame.unionByName, links)
