"""Operations dashboard reports: zone tiles, hourly availability and availability rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import LocalTime
from spokewise.functions.conditions import first_match
from spokewise.functions.geo import lookup_zone
from spokewise.models.alerts import ALERT_TYPES
from spokewise.models.staging import is_in_service, read_staged_history
from spokewise.plans.marts import get_current_marts
from spokewise.schemas import (
    BIKES_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    STATION_COL,
    TOTAL_CAPACITY_COL,
    ZONE_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots

# A zone gets the first status whose threshold exceeds its health score, otherwise green.
TRAFFIC_LIGHT_THRESHOLDS = {"red": 0.3, "amber": 0.6}


def build_zone_tiles(zone_health: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build one tile per zone for the latest poll from the zone health and alert marts."""
    count_exprs = {
        f"{alert_type.lower()}_alerts": F.count_if(F.col("alert_type") == alert_type)
        for alert_type in ALERT_TYPES
    }
    count_exprs["alerted_stations"] = F.count_distinct(STATION_COL)
    alert_counts = alerts.groupBy(ZONE_COL).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    health_score = F.col("cluster_health_score")
    status_cases = [
        (status, health_score < threshold)
        for status, threshold in TRAFFIC_LIGHT_THRESHOLDS.items()
    ]
    tiles = zone_health.filter("is_latest_snapshot").select(
        ZONE_COL,
        POLL_TIME_COL,
        "cluster_availability_pct",
        "system_availability_pct",
        health_score,
        "cluster_flow_direction",
        "recommended_truck_dispatches",
        first_match(status_cases, otherwise="green").alias("light"),
    )
    return tiles.join(alert_counts, ZONE_COL, "left").fillna(0, list(count_exprs))


def zone_dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    models: str | None = None,
) -> DataFrame:
    """Return each zone's current traffic light status, trucks needed and active alerts by type.

    If a `models` directory is given, read the stored marts instead of the landing table.
    """
    alerts, zone_health = get_current_marts(spark, data_dir, settings, models)
    return build_zone_tiles(zone_health, alerts)


def hourly_availability_curve(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compute capacity-weighted availability by local hour, excluding the overnight closure."""
    poll_totals = (
        read_lookback_snapshots(spark, data_dir, settings)
        .filter(
            is_in_service(settings)
            & F.isnotnull(BIKES_COL)
            & F.isnotnull(TOTAL_CAPACITY_COL)
        )
        .groupBy(POLL_TIME_COL)
        .agg(
            F.count("*").alias("rows"),
            F.sum(BIKES_COL).alias("bikes"),
            F.sum(TOTAL_CAPACITY_COL).alias("capacity"),
            F.count_if(LOW_BIKES_COL).alias("low_bikes"),
            F.count_if(LOW_DOCKS_COL).alias("low_docks"),
        )
    )
    return poll_totals.groupBy(
        LocalTime(POLL_TIME_COL, settings.time_zone).hour.alias("hour_of_day")
    ).agg(
        F.sum("rows").alias("snapshot_rows"),
        F.count("*").alias("polls"),
        F.try_divide(F.sum("bikes"), F.sum("capacity")).alias("availability"),
        (F.sum("low_bikes") / F.sum("rows")).alias("low_bike_share"),
        (F.sum("low_docks") / F.sum("rows")).alias("low_dock_share"),
    )


def availability_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compute capacity-weighted and unweighted availability by zone and day, with subtotals.

    The unweighted average overrepresents small stations and is included for comparison.
    """
    zone_poll_totals = (
        read_staged_history(spark, data_dir, settings)
        .dropna(subset=[BIKES_COL, TOTAL_CAPACITY_COL, "availability_pct"])
        .groupBy(lookup_zone(settings.zones).alias(ZONE_COL), POLL_TIME_COL)
        .agg(
            F.count("*").alias("rows"),
            F.sum(BIKES_COL).alias("bikes"),
            F.sum(TOTAL_CAPACITY_COL).alias("capacity"),
            F.sum("availability_pct").alias("shares"),
        )
        .withColumn(
            "snapshot_date",
            LocalTime(POLL_TIME_COL, settings.time_zone).date.cast("string"),
        )
    )
    return (
        zone_poll_totals.cube(ZONE_COL, "snapshot_date")
        .agg(
            F.sum("rows").alias("snapshot_rows"),
            F.try_divide(F.sum("bikes"), F.sum("capacity")).alias(
                "weighted_availability"
            ),
            (F.sum("shares") / F.sum("rows")).alias("plain_availability"),
        )
        .fillna("all")
    )
