"""Staging model: filter snapshots to in-service stations and add local calendar columns."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from spokewise.functions.clock import LocalTime
from spokewise.functions.stock import (
    is_low,
    is_operating,
    is_stale,
    replace_nan_with_null,
)
from spokewise.schemas import (
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    SNAPSHOT_COLUMNS,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import resolve_as_of, filter_polled_between
from spokewise.sources.tables import load_run_inputs, read_lookback_snapshots

STAGING_VIEW = "staged_snapshots"


def is_closed(settings: Settings) -> Column:
    """Return whether the poll time falls within the system's overnight closure."""
    return LocalTime(POLL_TIME_COL, settings.time_zone).is_within(
        settings.closes_at, settings.opens_at
    )


def is_in_service(settings: Settings) -> Column:
    """Return whether the station was operating and the system was open at poll time."""
    return is_operating() & ~is_closed(settings)


def local_calendar_columns(time_zone: str) -> dict[str, Column]:
    """Return the calendar columns derived solely from the poll time, keyed by column name."""
    local_time = LocalTime(POLL_TIME_COL, time_zone)
    return {
        "ingested_at_local": local_time.wall_time,
        "hour_of_day": local_time.hour,
        "day_of_week": local_time.day_of_week,
        "snapshot_date": local_time.date.cast("string"),
        "time_period": local_time.time_period,
    }


def stage(snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Filter snapshots to operating stations within the lookback window and service hours.

    Stored rows are not deduplicated or validated; the only cleanup is replacing NaN with null.
    Adds the local time, the rush-hour period and a flag for stale station reports.
    """
    if settings.lookback_days is not None:
        settings = resolve_as_of(settings, snapshots)
    recent_df = filter_polled_between(
        snapshots, settings.lookback_start, settings.as_of
    )
    in_service_df = replace_nan_with_null(recent_df.filter(is_in_service(settings)))
    if settings.alert_threshold is not None:
        in_service_df = in_service_df.withColumns(
            {
                LOW_BIKES_COL: is_low("availability_pct", settings.alert_threshold),
                LOW_DOCKS_COL: is_low("dock_pct", settings.alert_threshold),
            }
        )
    calendar_cols = [
        expr.alias(name)
        for name, expr in local_calendar_columns(settings.time_zone).items()
    ]
    return in_service_df.select(
        *SNAPSHOT_COLUMNS, *calendar_cols, is_stale().alias("is_stale_reading")
    )


def read_staged_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read and stage snapshots for backfills and reports. Only a lookback needs an as-of time."""
    return stage(
        read_lookback_snapshots(spark, data_dir, settings),
        replace(settings, lookback_days=None),
    )


def staged_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return recent in-service snapshots and register them as the `staged_snapshots` temp view."""
    staged_df = stage(*load_run_inputs(spark, data_dir, settings))
    staged_df.createOrReplaceTempView(STAGING_VIEW)
    return staged_df
