"""Service area lookup: a spatial join against a large table of overlapping bounding boxes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.stock import replace_nan_with_null
from spokewise.schemas import STATION_COL
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import SERVICE_AREAS, read_lookback_snapshots, read_table

# Coordinates are clamped to this many degrees for indexing only; containment uses the raw values.
_GRID_LIMIT = 1024.0
_MIN_CELL_SIZE = 2.0**-12


def _clamp_to_grid(col_name: str) -> Column:
    return F.least(F.greatest(col_name, F.lit(-_GRID_LIMIT)), F.lit(_GRID_LIMIT))


def _cell(col_name: str) -> Column:
    return F.floor(_clamp_to_grid(col_name) / F.col("cell_size"))


def assign_areas(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the number of containing areas and the best match to distinct rows with `lat` and `lon`.

    The best match has the lowest priority value, with ties broken by lowest id. Each area is indexed
    by the cells it overlaps (at most nine) on a grid scaled to its size, so each position is only
    compared with nearby areas.
    """
    extent = F.greatest(
        *[
            _clamp_to_grid(f"{c}_max") - _clamp_to_grid(f"{c}_min")
            for c in ("lat", "lon")
        ]
    )
    cell_size = F.pow(
        2.0, F.ceil(F.log2(F.greatest(extent / 2, F.lit(_MIN_CELL_SIZE))))
    )
    boxes = (
        replace_nan_with_null(areas)
        .filter("lat_min <= lat_max AND lon_min <= lon_max")
        .withColumn("cell_size", cell_size)
        .withColumn("area", F.struct("priority", "area_id", "area_name"))
    )
    probes = positions.withColumn(
        "cell_sizes", boxes.agg(F.collect_set("cell_size")).scalar()
    )
    probes = probes.withColumn("cell_size", F.explode_outer("cell_sizes"))
    probes = probes.withColumn(
        "cell", F.struct("cell_size", _cell("lat"), _cell("lon"))
    )
    for axis in ("lat", "lon"):
        cells = F.sequence(_cell(f"{axis}_min"), _cell(f"{axis}_max"))
        boxes = boxes.withColumn(f"{axis}_cell", F.explode(cells))
    boxes = boxes.withColumn("area_cell", F.struct("cell_size", "lat_cell", "lon_cell"))

    join_condition = F.expr(
        "cell = area_cell AND lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max"
    )
    return (
        probes.join(boxes, join_condition, "left")
        .groupBy(*positions.columns)
        .agg(
            F.count("area_id").alias("matching_areas"),
            F.min("area").alias("winner"),
        )
        .select(
            *positions.columns, "matching_areas", "winner.area_id", "winner.area_name"
        )
    )


def service_area_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return each station's distinct historical positions with their row count and service area."""
    positions = (
        replace_nan_with_null(
            read_lookback_snapshots(spark, data_dir, settings).select(
                STATION_COL, "lat", "lon"
            )
        )
        .groupBy(STATION_COL, "lat", "lon")
        .agg(F.count("*").alias("snapshot_rows"))
    )
    return assign_areas(positions, read_table(spark, data_dir, SERVICE_AREAS))
