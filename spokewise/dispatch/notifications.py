"""Detect alert changes between polls for crew notifications."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import MINUTE
from spokewise.functions.conditions import first_match, holds
from spokewise.functions.flow import STEP_LOOKBACK
from spokewise.models.alerts import SEVERITIES, generate_alerts, severity_level
from spokewise.models.staging import stage
from spokewise.models.velocity import compute_velocity_since
from spokewise.models.zoning import add_zones
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import get_latest_poll_time, filter_polled_between
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import load_run_inputs

_VELOCITY_ALERTS = ("CRITICAL_DRAIN", "IMMINENT_EMPTY")


def _drop_near_duplicate_polls(df: DataFrame, poll_time: datetime) -> DataFrame:
    """Drop polls less than a minute before `poll_time`, which would make its velocity null."""
    return df.filter(
        (F.col(POLL_TIME_COL) <= F.lit(poll_time - MINUTE))
        | (F.col(POLL_TIME_COL) >= F.lit(poll_time))
    )


def alert_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the alerts raised, escalated, eased or cleared between the last two polls.

    Polls less than a minute apart are deduplicated, keeping the later one. If a station has several
    rows in a poll, its worst severity is used. An alert is 'unconfirmed' rather than cleared if the
    latest poll lacks the data to evaluate it: the station is out of service or missing from the
    feed, or its counts or velocity are null.
    """
    staged = stage(*load_run_inputs(spark, data_dir, settings))
    latest_time = get_latest_poll_time(staged)
    is_latest = F.col(POLL_TIME_COL) == F.lit(latest_time)
    previous_time = get_latest_poll_time(
        filter_polled_between(staged, None, latest_time - MINUTE)
    )
    recent_df = filter_polled_between(staged, previous_time - STEP_LOOKBACK, None)
    recent_df = _drop_near_duplicate_polls(
        _drop_near_duplicate_polls(recent_df, latest_time), previous_time
    )
    velocity = checkpoint_rows(compute_velocity_since(recent_df, previous_time))

    severities = F.lit(list(SEVERITIES))
    level = severity_level()
    alert_levels = (
        generate_alerts(add_zones(velocity, settings))
        .groupBy(STATION_COL, "alert_type")
        .agg(
            F.min(F.when(~is_latest, level)).alias("before"),
            F.min(F.when(is_latest, level)).alias("now"),
        )
    )
    completeness_flags = (
        velocity.filter(is_latest)
        .groupBy(STATION_COL)
        .agg(
            F.some(F.isnotnull(VELOCITY_COL)).alias("has_velocity"),
            F.some(F.isnotnull(BIKES_COL) & F.isnotnull(DOCKS_COL)).alias("has_counts"),
        )
    )
    needs_velocity = F.col("alert_type").isin(*_VELOCITY_ALERTS)
    has_required_data = holds(
        F.when(needs_velocity, F.col("has_velocity")).otherwise(F.col("has_counts"))
    )

    previous_level = F.col("before")
    current_level = F.col("now")
    change_rules = [
        ("raised", previous_level.isNull()),
        ("unconfirmed", current_level.isNull() & ~has_required_data),
        ("cleared", current_level.isNull()),
        ("escalated", current_level < previous_level),
    ]
    return (
        alert_levels.filter(~previous_level.eqNullSafe(current_level))
        .join(completeness_flags, STATION_COL, "left")
        .select(
            STATION_COL,
            F.lit(latest_time).alias(POLL_TIME_COL),
            "alert_type",
            first_match(change_rules, otherwise="eased").alias("change"),
            F.get(severities, previous_level).alias("previous_severity"),
            F.get(severities, current_level).alias("alert_severity"),
        )
    )
