"""Plan bike transfers between stations within each zone, filling the largest deficits first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.dispatch.neighbours import current_stations
from spokewise.functions.geo import lookup_zone
from spokewise.functions.stock import is_low_stock
from spokewise.operators.running import with_offset, with_running_aggregate
from spokewise.schemas import BIKES_COL, DOCKS_COL, ZONE_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings

# Bucket width for the running aggregate over each zone's cumulative bike offsets.
_BIKES_PER_BUCKET = 100_000


def plan_transfers(
    stations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebalance low-stock and overflowing stations toward half full, limited by each zone's supply.

    Demand and supply are each converted to consecutive intervals by a cumulative sum, and every
    overlap is a transfer. Each overlap begins at the start of a demand or supply interval, so an
    as-of lookup on the opposite side at those offsets finds all transfers without a pairwise join.
    """
    surplus = F.expr(f"{BIKES_COL} - ({BIKES_COL} + {DOCKS_COL}) DIV 2")
    imbalances = stations.filter(
        (is_low_stock(BIKES_COL) | is_low_stock(DOCKS_COL)) & (surplus != 0)
    ).select(
        lookup_zone(settings.zones).alias(ZONE_COL),
        "id",
        (surplus > 0).alias("is_offer"),
        F.abs(surplus).alias("bikes"),
    )
    intervals = with_offset(
        imbalances,
        "start",
        F.col("bikes"),
        [ZONE_COL, "is_offer"],
        [F.desc("bikes"), "id"],
    )

    is_supply = F.col("is_offer")
    start = F.col("start")
    matched = F.col("partner")
    end = start + F.col("bikes")
    is_probe = is_supply != F.col("line_of_offers")
    overlaps = with_running_aggregate(
        intervals.withColumn("line_of_offers", F.explode(F.lit([False, True]))),
        name="partner",
        combine=F.max,
        value=F.when(~is_probe, F.struct(end.alias("end"), "id")),
        keys=[ZONE_COL, "line_of_offers"],
        order=[start, is_supply],
        bucket=F.floor(start / _BIKES_PER_BUCKET),
    )
    return overlaps.filter(is_probe & (matched["end"] > start)).select(
        ZONE_COL,
        F.when(is_supply, F.col("id"))
        .otherwise(matched["id"])
        .alias("from_station_id"),
        F.when(is_supply, matched["id"]).otherwise(F.col("id")).alias("to_station_id"),
        (F.least(end, matched["end"]) - start).alias("bikes_moved"),
    )


def zone_transfer_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan transfers from overflowing to low-stock stations in each zone for the latest poll."""
    return plan_transfers(current_stations(spark, data_dir, settings), settings)
