"""Reliability reports for ingestion, station feeds and station equipment."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    EPOCH,
    HOUR,
    LocalTime,
    to_micros,
    period_number,
    utc_date,
)
from spokewise.functions.conditions import first_match, holds
from spokewise.functions.stock import is_stale
from spokewise.models.audit import MIN_COVERAGE_PERCENT, MIN_POLLS_PER_HOUR
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.running import with_offset
from spokewise.schemas import (
    BIKES_COL,
    INGEST_DATE_COL,
    DOCKS_COL,
    POLL_TIME_COL,
    LAST_REPORTED_COL,
    STATION_COL,
)
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.polls import get_latest_poll_time, get_time_span
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import read_lookback_snapshots


def _get_completed_hours(snapshots: DataFrame) -> DataFrame:
    """Return all epoch hours from the first poll's (inclusive) to the latest poll's (exclusive)."""
    time_span = get_time_span(snapshots) or (EPOCH, EPOCH)
    return snapshots.sparkSession.range(
        *[(poll_time - EPOCH) // HOUR for poll_time in time_span]
    ).toDF("hour")


def daily_ingestion_uptime(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compute uptime per local day. Unlike the hourly audit, this includes hours with no polls."""
    snapshots = read_lookback_snapshots(spark, data_dir, settings)
    hours = _get_completed_hours(snapshots)
    epoch_hour = period_number(POLL_TIME_COL, HOUR).alias("hour")
    for metric, col_name in (("polls", POLL_TIME_COL), ("stations", STATION_COL)):
        hourly_counts = snapshots.groupBy(epoch_hour).agg(
            F.count_distinct(col_name).alias(metric)
        )
        hours = hours.join(hourly_counts, "hour", "left")

    start_time = F.timestamp_micros(F.col("hour") * to_micros(HOUR))
    daily_max_stations = F.max("stations").over(Window.partitionBy("local_date"))
    failure_cases = [
        ("silent", F.isnull("polls")),
        ("gap", F.col("polls") < MIN_POLLS_PER_HOUR),
        (
            "low_coverage",
            F.col("stations") * 100 < daily_max_stations * MIN_COVERAGE_PERCENT,
        ),
    ]
    statuses = ("silent", "gap", "low_coverage", "healthy")
    return (
        hours.withColumn("local_date", LocalTime(start_time, settings.time_zone).date)
        .withColumn("kind", first_match(failure_cases, otherwise="healthy"))
        .groupBy("local_date")
        .agg(
            F.count("*").alias("total_hours"),
            *[
                F.count_if(F.col("kind") == status).alias(f"{status}_hours")
                for status in statuses
            ],
        )
        .withColumn("uptime", F.col("healthy_hours") / F.col("total_hours"))
    )


def _summarise_station_days(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """Aggregate polls per station and UTC day, keeping what is needed to merge streaks across days.

    `poll_no` is the global poll sequence number; `seen_no` is the row number per station and day.
    """
    station_day_window = Window.partitionBy(STATION_COL, INGEST_DATE_COL).orderBy(
        POLL_TIME_COL
    )
    row_num = F.col("seen_no")
    fresh_row_num = F.when(~F.col("is_stale"), row_num)
    return (
        snapshots.groupBy(STATION_COL, POLL_TIME_COL)
        .agg(
            holds(is_stale(F.max(LAST_REPORTED_COL))).alias("is_stale"),
            utc_date(POLL_TIME_COL).alias(INGEST_DATE_COL),
        )
        .join(broadcast_if_small(polls), POLL_TIME_COL)
        .withColumn("seen_no", F.row_number().over(station_day_window))
        .withColumn(
            "absence", F.col("poll_no") - F.lag("poll_no").over(station_day_window) - 1
        )
        .withColumn(
            "stale_run",
            row_num
            - F.coalesce(F.max(fresh_row_num).over(station_day_window), F.lit(0)),
        )
        .groupBy(STATION_COL, INGEST_DATE_COL)
        .agg(
            F.min(POLL_TIME_COL).alias("first_seen"),
            F.max(POLL_TIME_COL).alias("last_seen"),
            F.min("poll_no").alias("first_poll_no"),
            F.max("poll_no").alias("last_poll_no"),
            F.count("*").alias("polls"),
            F.max("absence").alias("absence"),
            F.count_if("is_stale").alias("stale_polls"),
            F.max("stale_run").alias("stale_run"),
            F.count_if(F.col("stale_run") == row_num).alias("stale_from_start"),
            F.max(fresh_row_num).alias("last_fresh_no"),
        )
    )


def station_feed_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Count each station's missed and stale polls, and find the longest streak of each."""
    snapshots = read_lookback_snapshots(spark, data_dir, settings)
    polls = snapshots.select(POLL_TIME_COL).distinct()
    polls = checkpoint_rows(
        with_offset(polls, "poll_no", F.lit(1), [], [POLL_TIME_COL])
    )
    station_window = Window.partitionBy(STATION_COL).orderBy(INGEST_DATE_COL)
    prior_days_window = station_window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_prior_days(agg_expr: Column) -> Column:
        return F.coalesce(agg_expr.over(prior_days_window), F.lit(0))

    prior_poll_count = F.col("seen_before")
    prior_stale_streak = prior_poll_count - aggregate_prior_days(
        F.max(prior_poll_count + F.col("last_fresh_no"))
    )
    cross_day_gap = (
        F.col("first_poll_no") - F.lag("last_poll_no").over(station_window) - 1
    )
    expected_polls = F.max("last_poll_no") - F.min("first_poll_no") + 1
    latest_poll_time = F.lit(get_latest_poll_time(polls))
    return (
        _summarise_station_days(snapshots, polls)
        .withColumn("seen_before", aggregate_prior_days(F.sum("polls")))
        .withColumns(
            {
                "absence": F.greatest("absence", cross_day_gap, F.lit(0)),
                "stale_run": F.greatest(
                    "stale_run", prior_stale_streak + F.col("stale_from_start")
                ),
            }
        )
        .groupBy(STATION_COL)
        .agg(
            F.min("first_seen").alias("first_seen_utc"),
            F.max("last_seen").alias("last_seen_utc"),
            F.sum("polls").alias("polls_seen"),
            (expected_polls - F.sum("polls")).alias("polls_missed"),
            F.max("absence").alias("longest_absence"),
            F.sum("stale_polls").alias("stale_polls"),
            F.max("stale_run").alias("longest_stale_run"),
            (F.max("last_seen") == latest_poll_time).alias("in_latest_poll"),
        )
    )


def disabled_equipment(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Report disabled bikes and docks, closures and capacity mismatches per station and day."""
    count_cols = [
        F.col(name)
        for name in (BIKES_COL, "num_bikes_disabled", DOCKS_COL, "num_docks_disabled")
    ]
    return (
        read_lookback_snapshots(spark, data_dir, settings)
        .filter(
            reduce(
                operator.and_,
                [count >= 0 for count in count_cols],
                F.col("is_installed"),
            )
        )
        .groupBy(STATION_COL, POLL_TIME_COL)
        .agg(
            F.max("num_bikes_disabled").alias("bikes_disabled"),
            F.max("num_docks_disabled").alias("docks_disabled"),
            F.bool_or(F.greatest(BIKES_COL, DOCKS_COL) == 0).alias("is_closed"),
            F.bool_or(sum(count_cols) != F.col("capacity")).alias("is_mismatch"),
        )
        .groupBy(
            STATION_COL,
            LocalTime(POLL_TIME_COL, settings.time_zone).date.alias("local_date"),
        )
        .agg(
            F.count("*").alias("polls"),
            F.max("bikes_disabled").alias("max_bikes_disabled"),
            F.max("docks_disabled").alias("max_docks_disabled"),
            F.count_if("is_closed").alias("closed_polls"),
            F.count_if("is_mismatch").alias("mismatch_polls"),
        )
    )
