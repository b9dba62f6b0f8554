"""Commuting reports: rush-hour bike flows, overnight stock changes and hourly station profiles."""

from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import LocalTime
from spokewise.functions.flow import station_role
from spokewise.functions.stock import is_low_stock
from spokewise.models.zoning import zoned_history
from spokewise.operators.timeline import drop_overlap_rows
from spokewise.reports.readings import readings, get_sliced_readings
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
    ZONE_COL,
)
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots

# Local time ranges in which a reading counts as a station's closing or opening stock.
CLOSING_WINDOW = (time(0, 0), time(0, 30))
OPENING_WINDOW = (time(5, 0), time(6, 0))


def rush_hour_zone_flow(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Sum bikes gained and lost per zone, day and period; rank 1 has the largest net outflow."""
    zoned = zoned_history(spark, data_dir, settings, last_used="lon")
    bikes_change = F.col(BIKES_COL) - F.col("prior_bikes_available")
    drain_rank_window = Window.partitionBy("snapshot_date", "time_period").orderBy(
        "net_bikes"
    )
    return (
        zoned.filter(F.isnotnull(VELOCITY_COL))
        .groupBy(ZONE_COL, "snapshot_date", "time_period")
        .agg(
            F.count_distinct(STATION_COL).alias("stations"),
            F.sum(F.greatest(bikes_change, F.lit(0))).alias("bikes_gained"),
            F.sum(F.greatest(-bikes_change, F.lit(0))).alias("bikes_lost"),
            F.sum(bikes_change).alias("net_bikes"),
        )
        .withColumn("drain_rank", F.rank().over(drain_rank_window).cast("bigint"))
    )


def commuter_station_roles(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return each station's velocity and role in weekday rush hours, and flag role reversals."""
    local_time = LocalTime(POLL_TIME_COL, settings.time_zone)

    def compute_period_velocity(period: str) -> Column:
        is_in_period = F.col("weekday_period") == period
        net_change = F.sum(F.when(is_in_period, F.col("bikes_change")))
        return net_change / F.sum(F.when(is_in_period, F.col("step_minutes")))

    morning_velocity = compute_period_velocity("morning_rush")
    evening_velocity = compute_period_velocity("evening_rush")
    sorted_roles = F.array_sort(F.array("morning_role", "evening_role"))
    return (
        drop_overlap_rows(
            get_sliced_readings(read_lookback_snapshots(spark, data_dir, settings))
        )
        .withColumn(
            "weekday_period", F.when(~local_time.is_weekend, local_time.time_period)
        )
        .groupBy(STATION_COL)
        .agg(
            morning_velocity.alias("morning_velocity"),
            station_role(morning_velocity).alias("morning_role"),
            evening_velocity.alias("evening_velocity"),
            station_role(evening_velocity).alias("evening_role"),
        )
        .withColumn("reverses", sorted_roles == F.lit(["sink", "source"]))
    )


def overnight_stock_changes(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compare each station's last reading before the overnight closure with its first after it."""
    local_time = LocalTime(POLL_TIME_COL, settings.time_zone)
    is_closing = local_time.is_within(*CLOSING_WINDOW)
    is_opening = local_time.is_within(*OPENING_WINDOW)
    reading = F.struct(
        POLL_TIME_COL, BIKES_COL, is_low_stock(BIKES_COL).alias("is_low")
    )
    closing = F.col("closing")
    opening = F.col("opening")
    return (
        readings(
            read_lookback_snapshots(spark, data_dir, settings).filter(
                is_closing | is_opening
            )
        )
        .groupBy(STATION_COL, local_time.date.alias("local_date"))
        .agg(
            F.max(F.when(is_closing, reading)).alias("closing"),
            F.min(F.when(is_opening, reading)).alias("opening"),
        )
        .dropna(subset=["closing", "opening"])
        .select(
            STATION_COL,
            "local_date",
            closing[POLL_TIME_COL].alias("closed_at_utc"),
            opening[POLL_TIME_COL].alias("opened_at_utc"),
            closing[BIKES_COL].alias("closing_bikes"),
            opening[BIKES_COL].alias("opening_bikes"),
            (opening[BIKES_COL] - closing[BIKES_COL]).alias("bikes_change"),
            opening.is_low.alias("opens_low"),
        )
    )


def station_hourly_profile(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compute each station's stock statistics by local hour, for weekdays and for weekends."""
    local_time = LocalTime(POLL_TIME_COL, settings.time_zone)
    # The groups are small, so a sort-based median is a third cheaper than the `median` aggregate.
    group_keys = (STATION_COL, "is_weekend", "hour_of_day")
    row_num = F.row_number().over(Window.partitionBy(*group_keys).orderBy(BIKES_COL))
    is_median_row = (
        row_num * 2 - F.count("*").over(Window.partitionBy(*group_keys))
    ).between(0, 2)
    return (
        readings(read_lookback_snapshots(spark, data_dir, settings))
        .withColumns(
            {"is_weekend": local_time.is_weekend, "hour_of_day": local_time.hour}
        )
        .withColumn("middle_bikes", F.when(is_median_row, F.col(BIKES_COL)))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("readings"),
            F.avg(BIKES_COL).alias("avg_bikes"),
            F.avg("middle_bikes").alias("median_bikes"),
            (F.count_if(F.col(BIKES_COL) == 0) / F.count("*")).alias("empty_share"),
            (F.count_if(F.col(DOCKS_COL) == 0) / F.count("*")).alias("full_share"),
        )
    )
