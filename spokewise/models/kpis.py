"""System KPIs: system-wide metrics per poll, with day-over-day comparisons."""

from dataclasses import replace
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR, LocalTime
from spokewise.functions.rounding import round_half_up, rounded_ratio
from spokewise.models.audit import audit_hours
from spokewise.models.staging import stage
from spokewise.operators.timeline import with_day_earlier
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    STATION_COL,
    TOTAL_CAPACITY_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.sinks import publish_job_table
from spokewise.sources.tables import load_run_inputs

_AVAILABILITY_COL = "system_availability_pct"
_PROBLEM_COUNT_COLUMNS = ("empty_stations", "full_stations", "stations_to_rebalance")

# The weekly review uses a longer nightly closure and a higher alert threshold, as of six hours ago.
WEEKLY_REVIEW_SETTINGS = Settings(
    lookback_days=7, closes_at=time(0), opens_at=time(6), alert_threshold=0.15
)
WEEKLY_REVIEW_DELAY = 6 * HOUR


def _uptime_ratio(audit: DataFrame, settings: Settings) -> Column:
    """Return the healthy share of completed hours in the last 24 hours, including closed hours."""
    window_start = LocalTime("run_at", settings.time_zone).wall_time - F.expr(
        "INTERVAL 24 HOURS"
    )
    last_24h = audit.filter(F.col("audit_hour_start") >= window_start)
    uptime = rounded_ratio(F.count_if("hour_is_healthy"), F.count("hour_is_healthy"))
    return last_24h.agg(uptime).scalar()


def poll_kpis(
    staged: DataFrame, audit: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute KPIs per staged poll. Comparisons are null if there is no poll a day earlier."""
    # Count distinct stations separately, or every partial sum would also be shuffled per station.
    station_counts = staged.groupBy(POLL_TIME_COL).agg(
        LocalTime(POLL_TIME_COL, settings.time_zone).wall_time.alias(
            "ingested_at_local"
        ),
        F.count_distinct(STATION_COL).alias("stations_reporting"),
    )
    totals = staged.groupBy(POLL_TIME_COL).agg(
        F.sum(BIKES_COL).alias("total_bikes_available"),
        F.sum(DOCKS_COL).alias("total_docks_available"),
        F.sum(TOTAL_CAPACITY_COL).alias(TOTAL_CAPACITY_COL),
        F.count_if(F.col(BIKES_COL) == 0).alias("empty_stations"),
        F.count_if(F.col(DOCKS_COL) == 0).alias("full_stations"),
        F.count_if(F.col(LOW_BIKES_COL) | F.col(LOW_DOCKS_COL)).alias(
            "stations_to_rebalance"
        ),
    )
    totals = checkpoint_rows(totals)
    polls = station_counts.join(totals, POLL_TIME_COL)
    polls = polls.withColumn(
        _AVAILABILITY_COL, rounded_ratio("total_bikes_available", TOTAL_CAPACITY_COL)
    )

    metric_cols = (_AVAILABILITY_COL, *_PROBLEM_COUNT_COLUMNS)
    previous_day = F.col("day_earlier")
    deltas = {name: F.col(name) - previous_day[name] for name in metric_cols}
    return with_day_earlier(polls, [], metric_cols).select(
        *polls.columns,
        *[previous_day[name].alias(f"{name}_24h_ago") for name in metric_cols],
        round_half_up(deltas[_AVAILABILITY_COL]).alias("system_availability_delta_24h"),
        *[deltas[name].alias(f"{name}_delta_24h") for name in _PROBLEM_COUNT_COLUMNS],
        _uptime_ratio(audit, settings).alias("uptime_24h"),
        (F.col(POLL_TIME_COL) == totals.agg(F.max(POLL_TIME_COL)).scalar()).alias(
            "is_latest_snapshot"
        ),
    )


def system_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the table of system-wide availability, problem stations and ingestion uptime."""
    snapshots, settings = load_run_inputs(spark, data_dir, settings)
    kpis = poll_kpis(
        stage(snapshots, settings), audit_hours(snapshots, settings), settings
    )
    return publish_job_table(target, "system_kpis", kpis)


def system_kpis_with_settings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the system KPI model with the weekly review settings."""
    _, settings = load_run_inputs(spark, data_dir, WEEKLY_REVIEW_SETTINGS)
    settings = replace(settings, as_of=settings.as_of - WEEKLY_REVIEW_DELAY)
    return system_kpis(spark, data_dir, settings, target)
