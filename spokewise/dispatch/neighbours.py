"""Cross-zone spatial queries on the latest poll: nearest donors, one-to-one matching and hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.geo import cartesian_point, grid_cell, has_coordinates_in_range
from spokewise.functions.stock import has_valid_counts, is_operating, is_low_stock
from spokewise.operators.components import connected_components
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.matching import match_nearest
from spokewise.operators.spatial import clique_cell_size, find_linked_cliques, nearest
from spokewise.schemas import BIKES_COL, DOCKS_COL, STATION_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import filter_latest_poll
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import read_latest_snapshots, read_lookback_snapshots

DONORS_PER_STATION = 3
HOTSPOT_LINK_M = 500
MAX_PAIR_DISTANCE_M = 2000


def current_stations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return one row per operating station in the latest poll with valid counts and coordinates."""
    if settings.as_of is None:
        snapshots = read_latest_snapshots(spark, data_dir)
    else:
        snapshots = read_lookback_snapshots(spark, data_dir, settings)
    return (
        filter_latest_poll(snapshots)
        .filter(is_operating() & has_valid_counts() & has_coordinates_in_range())
        .groupBy(F.col(STATION_COL).alias("id"))
        .agg(F.min(F.struct(BIKES_COL, DOCKS_COL, "lat", "lon")).alias("least"))
        .select("id", "least.*")
        .withColumn("point", cartesian_point())
    )


def nearest_donor_stations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = DONORS_PER_STATION,
) -> DataFrame:
    """Find each low-stock station's nearest donors that can supply bikes and remain half full."""
    stations = checkpoint_rows(current_stations(spark, data_dir, settings))
    donors = stations.withColumn(
        "spare_bikes", F.expr(f"({BIKES_COL} - {DOCKS_COL}) DIV 2")
    )
    donors = donors.filter("spare_bikes > 0").select("id", "point", "spare_bikes")
    return nearest(stations.filter(is_low_stock(BIKES_COL)), donors, count).selectExpr(
        f"id AS {STATION_COL}",
        "place",
        "target.id AS donor_id",
        "distance_m",
        "target.spare_bikes",
    )


def pickup_dropoff_matching(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_distance_m: int = MAX_PAIR_DISTANCE_M,
) -> DataFrame:
    """Match each low-stock station to a distinct overflowing one, if any, nearest pairs first."""
    stations = checkpoint_rows(
        current_stations(spark, data_dir, settings)
        .filter(is_low_stock(BIKES_COL) | is_low_stock(DOCKS_COL))
        .select("id", "point", is_low_stock(BIKES_COL).alias("is_left"))
    )
    return (
        stations.filter("is_left")
        .join(match_nearest(stations, max_distance_m), F.expr("id = left_id"), "left")
        .selectExpr(
            f"id AS {STATION_COL}", "right_id AS pickup_station_id", "distance_m"
        )
    )


def shortage_hotspots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    link_m: int = HOTSPOT_LINK_M,
) -> DataFrame:
    """Cluster nearby low-stock stations into hotspots using connected components.

    Stations within `link_m` metres are linked. They are first grouped into grid cells small enough
    to form cliques, so the graph scales with the area covered, not the number of nearby pairs.
    """
    low_stock_stations = checkpoint_rows(
        current_stations(spark, data_dir, settings)
        .filter(is_low_stock(BIKES_COL))
        .withColumn("cell", grid_cell("point", clique_cell_size(link_m)))
    )
    positions = low_stock_stations.groupBy("point").agg(F.min("id").alias("id"))
    edges = find_linked_cliques(checkpoint_rows(positions), link_m).repartitionByRange(
        "cell"
    )
    cell_hotspots = (
        low_stock_stations.groupBy("cell")
        .agg(F.min("id").alias("node"))
        .join(connected_components(edges), "node", "left")
        .select("cell", F.coalesce("component", "node").alias("hotspot_id"))
    )
    members = checkpoint_rows(
        low_stock_stations.join(cell_hotspots, "cell").select(
            "id", "hotspot_id", BIKES_COL
        )
    )
    hotspot_sizes = members.groupBy("hotspot_id").agg(
        F.count("*").alias("hotspot_stations"),
        F.count_if(F.col(BIKES_COL) == 0).alias("empty_stations"),
    )
    return members.join(broadcast_if_small(hotspot_sizes), "hotspot_id").selectExpr(
        f"id AS {STATION_COL}", "hotspot_id", "hotspot_stations", "empty_stations"
    )
