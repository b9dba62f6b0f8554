"""Velocity model: the rate of change of each station's bikes and docks between consecutive polls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import MINUTE, elapsed
from spokewise.functions.flow import minutes_to_empty, rate_per_minute, velocity_status
from spokewise.models.staging import local_calendar_columns, stage
from spokewise.operators.previous_row import (
    PREVIOUS_COL,
    find_hot_keys,
    with_previous_row,
)
from spokewise.schemas import (
    BIKES_COL,
    INGEST_DATE_COL,
    DOCKS_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    LAST_REPORTED_COL,
    SNAPSHOT_COLUMNS,
    STATION_COL,
    VELOCITY_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.sinks import Layout, publish_job_table
from spokewise.sources.tables import load_run_inputs

# Columns whose statistics let readers skip row groups and pages in snapshot-level tables.
LOOKUP_COLUMNS = (STATION_COL, POLL_TIME_COL, "ingested_at_local", "time_period")
VELOCITY_LAYOUT = Layout(
    (INGEST_DATE_COL,), (STATION_COL, "time_period"), statistics_of=LOOKUP_COLUMNS
)

_LEADING_SORT_COLUMNS = (POLL_TIME_COL, BIKES_COL, DOCKS_COL)


def _get_tie_breakers(last_col: str) -> list[str]:
    """Return the stored columns, through `last_col`, that order a station's rows within one poll."""
    excluded_cols = (STATION_COL, *_LEADING_SORT_COLUMNS, "is_installed", "is_renting")
    candidate_cols = SNAPSHOT_COLUMNS[: SNAPSHOT_COLUMNS.index(last_col) + 1]
    return [name for name in candidate_cols if name not in excluded_cols]


def add_velocity(
    staged_df: DataFrame,
    earlier: DataFrame | None = None,
    last_used: str = LAST_REPORTED_COL,
    time_zone: str | None = None,
) -> DataFrame:
    """Add velocity metrics by comparing each staged row with its station's previous row.

    `earlier` holds staged rows that precede all of `staged_df` and only supply lag values. They are
    reduced to one per station before any shuffle, which keeps incremental refreshes cheap.
    `last_used` is the last stored column the caller reads besides poll time, bikes and docks.
    Later columns cannot affect its result, so they are excluded from the sort and the shuffle.
    If the staging `time_zone` is given, calendar columns also skip the shuffle and are recomputed.
    """
    calendar_cols = {} if time_zone is None else local_calendar_columns(time_zone)
    df = staged_df.drop(*calendar_cols).withColumn("_is_wanted", F.lit(True))
    if earlier is not None:
        seed_df = earlier.groupBy(STATION_COL).agg(
            F.max(F.struct(*_LEADING_SORT_COLUMNS)).alias("last")
        )
        df = df.unionByName(
            seed_df.select(STATION_COL, "last.*"), allowMissingColumns=True
        )
    hot_keys = find_hot_keys(staged_df, STATION_COL)
    df = with_previous_row(
        df, STATION_COL, _LEADING_SORT_COLUMNS, _get_tie_breakers(last_used), hot_keys
    )

    prior = F.col(PREVIOUS_COL)
    minutes_col = "minutes_since_prior_snapshot"
    return (
        df.filter("_is_wanted")
        .withColumns(calendar_cols)
        .withColumn(minutes_col, elapsed(prior[POLL_TIME_COL], POLL_TIME_COL, MINUTE))
        .withColumn(
            VELOCITY_COL, rate_per_minute(BIKES_COL, prior[BIKES_COL], minutes_col)
        )
        .select(
            "station_id",
            "short_name",
            "name",
            "lat",
            "lon",
            "num_bikes_available",
            "num_docks_available",
            "total_operational_capacity",
            "availability_pct",
            "dock_pct",
            "is_critically_low_bikes",
            "is_critically_low_docks",
            "is_stale_reading",
            prior[BIKES_COL].alias("prior_bikes_available"),
            prior[POLL_TIME_COL].alias("prior_ingested_at_utc"),
            minutes_col,
            VELOCITY_COL,
            rate_per_minute(DOCKS_COL, prior[DOCKS_COL], minutes_col).alias(
                "dock_fill_velocity_per_min"
            ),
            minutes_to_empty(BIKES_COL, VELOCITY_COL).alias(MINUTES_TO_EMPTY_COL),
            velocity_status(VELOCITY_COL).alias("velocity_status"),
            "hour_of_day",
            "day_of_week",
            "time_period",
            "snapshot_date",
            "ingested_at_utc",
            "ingested_at_local",
        )
    )


def compute_velocity_since(staged_df: DataFrame, start: datetime) -> DataFrame:
    """Compute velocity for rows at or after `start` without sorting the earlier rows."""
    is_in_range = F.col(POLL_TIME_COL) >= F.lit(start)
    return add_velocity(
        staged_df.filter(is_in_range), earlier=staged_df.filter(~is_in_range)
    )


def station_velocity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the station velocity table: bike and dock rates per minute, and minutes to empty."""
    velocity_df = add_velocity(
        stage(*load_run_inputs(spark, data_dir, settings)), time_zone=settings.time_zone
    )
    return publish_job_table(target, "station_velocity", velocity_df, VELOCITY_LAYOUT)
