"""Zone health model: stock, flow, health score and recommended truck dispatches per zone and poll."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.conditions import first_match
from spokewise.functions.flow import MAX_STEP_MINUTES, STATION_ROLES
from spokewise.functions.geo import lookup_zone
from spokewise.functions.rounding import round_half_up, rounded_ratio
from spokewise.models.staging import stage
from spokewise.models.velocity import add_velocity
from spokewise.models.zoning import add_zones
from spokewise.schemas import (
    BIKES_COL,
    INGEST_DATE_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    STATION_COL,
    TOTAL_CAPACITY_COL,
    VELOCITY_COL,
    ZONE_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.sinks import Layout, publish_job_table
from spokewise.sources.tables import load_run_inputs
from spokewise.tuning import MAX_PARTITION_BYTES_KEY, limit_task_size

ZONE_HEALTH_LAYOUT = Layout((INGEST_DATE_COL,), (ZONE_COL, POLL_TIME_COL))

# Thresholds, in bikes per minute, for classifying a zone's net flow as mild or strong.
MILD_FLOW, STRONG_FLOW = 0.3, 1.0
FLOW_DIRECTIONS = (
    "strong_outflow",
    "mild_outflow",
    "balanced",
    "mild_inflow",
    "strong_inflow",
    "unknown",
)
# Health score weights: bike availability, share of stations not low on bikes, and depletion trend.
STOCK_WEIGHT = 0.5
COVERAGE_WEIGHT = 0.3
TREND_WEIGHT = 0.2
STATIONS_PER_TRUCK = 3

# Scaling by the LCM of all valid poll intervals turns every velocity into an integer, so sums are
# exact regardless of the order in which partitions are aggregated.
_FLOW_SCALE_MINUTES = math.lcm(*range(1, MAX_STEP_MINUTES + 1))


def _scaled_flow() -> Column:
    bike_delta = F.col(BIKES_COL).cast("decimal(20, 0)") - F.col(
        "prior_bikes_available"
    )
    scale_factor = F.call_function(
        "div", F.lit(_FLOW_SCALE_MINUTES), F.col("minutes_since_prior_snapshot")
    )
    return F.when(F.isnotnull(VELOCITY_COL), bike_delta * scale_factor)


def _flow_direction(flow: Column) -> Column:
    mild = round(MILD_FLOW * _FLOW_SCALE_MINUTES)
    strong = round(STRONG_FLOW * _FLOW_SCALE_MINUTES)
    directions = [
        ("strong_outflow", flow <= -strong),
        ("mild_outflow", flow <= -mild),
        ("balanced", flow < mild),
        ("mild_inflow", flow < strong),
        ("strong_inflow", flow.isNotNull()),
    ]
    return first_match(directions, otherwise="unknown")


def _health_score(availability: Column, mean_velocity: Column) -> Column:
    stock = F.coalesce(availability, F.lit(0.5))
    coverage = 1 - F.try_divide("stations_low_bikes", "total_stations")
    trend = 1 + F.greatest(F.least(mean_velocity, F.lit(0.0)), F.lit(-1.0))
    return round_half_up(
        stock * STOCK_WEIGHT + coverage * COVERAGE_WEIGHT + trend * TREND_WEIGHT
    )


def count_stations(df: DataFrame) -> DataFrame:
    """Count distinct stations per zone and poll.

    The distinct count runs separately so the other zone metrics are not shuffled once per station.
    Each task holds an aggregation key for nearly every input row, so tasks must be small to avoid spills.
    """
    counts_df = df.groupBy(ZONE_COL, POLL_TIME_COL).agg(
        F.count_distinct(STATION_COL).alias("total_stations")
    )
    with limit_task_size(df.sparkSession, MAX_PARTITION_BYTES_KEY):
        return checkpoint_rows(counts_df)


def score_zones(
    zoned_df: DataFrame, station_counts_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate health metrics per zone and poll. Zone and system availability are capacity-weighted.

    Callers that can compute `count_stations` more cheaply may pass its result as `station_counts_df`.
    """
    station_counts_df = (
        count_stations(zoned_df) if station_counts_df is None else station_counts_df
    )
    time_cols = (
        POLL_TIME_COL,
        "ingested_at_local",
        "snapshot_date",
        "time_period",
        "hour_of_day",
    )
    count_exprs = {
        "stations_low_bikes": F.count_if(LOW_BIKES_COL),
        "stations_low_docks": F.count_if(LOW_DOCKS_COL),
        **{
            f"{role}_stations": F.count_if(F.col("station_role") == role)
            for role in STATION_ROLES
        },
        **{
            f"{status}_stations": F.count_if(F.col("velocity_status") == status)
            for status in ("critical_drain", "moderate_drain")
        },
        "total_bikes_available": F.sum(BIKES_COL),
        "total_docks_available": F.sum(DOCKS_COL),
        TOTAL_CAPACITY_COL: F.sum(TOTAL_CAPACITY_COL),
    }
    aggregated_df = zoned_df.groupBy(ZONE_COL, *time_cols).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        round_half_up(F.avg("availability_pct")).alias("avg_station_availability_pct"),
        round_half_up(F.min("availability_pct")).alias("min_station_availability_pct"),
        round_half_up(F.min(MINUTES_TO_EMPTY_COL), 1).alias("min_est_minutes_to_empty"),
        F.sum(_scaled_flow()).alias("flow"),
        F.count(VELOCITY_COL).cast("decimal(19, 0)").alias("velocities"),
    )

    availability = rounded_ratio("total_bikes_available", TOTAL_CAPACITY_COL)
    mean_velocity = rounded_ratio("flow", F.col("velocities") * _FLOW_SCALE_MINUTES)
    low_station_count = F.col("stations_low_bikes") + F.col("stations_low_docks")
    poll_window = Window.partitionBy(POLL_TIME_COL)
    system_availability = rounded_ratio(
        F.sum("total_bikes_available").over(poll_window),
        F.sum(TOTAL_CAPACITY_COL).over(poll_window),
    )
    zones_df = aggregated_df.join(station_counts_df, [ZONE_COL, POLL_TIME_COL])
    return zones_df.withColumn("system_availability_pct", system_availability).select(
        ZONE_COL,
        *time_cols,
        "total_stations",
        *count_exprs,
        availability.alias("cluster_availability_pct"),
        "avg_station_availability_pct",
        "min_station_availability_pct",
        mean_velocity.alias("avg_depletion_velocity"),
        rounded_ratio("flow", F.lit(_FLOW_SCALE_MINUTES)).alias("net_cluster_flow"),
        "min_est_minutes_to_empty",
        _flow_direction(F.col("flow")).alias("cluster_flow_direction"),
        _health_score(availability, mean_velocity).alias("cluster_health_score"),
        F.ceil(low_station_count / STATIONS_PER_TRUCK).alias(
            "recommended_truck_dispatches"
        ),
        (
            F.col(POLL_TIME_COL) == station_counts_df.agg(F.max(POLL_TIME_COL)).scalar()
        ).alias("is_latest_snapshot"),
        "system_availability_pct",
    )


def zone_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the zone health table: stock, flow, health score and truck dispatches per zone and poll."""
    staged_df = stage(*load_run_inputs(spark, data_dir, settings))
    zoned_df = add_zones(add_velocity(staged_df, last_used=LOW_DOCKS_COL), settings)
    health_df = score_zones(
        zoned_df,
        count_stations(staged_df.withColumn(ZONE_COL, lookup_zone(settings.zones))),
    )
    return publish_job_table(target, "zone_health", health_df, ZONE_HEALTH_LAYOUT)
