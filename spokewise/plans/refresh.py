"""Incrementally refresh the full-history velocity table by overwriting changed date partitions."""

import json
from dataclasses import replace
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import MICROSECOND, ONE_DAY, utc_date
from spokewise.models.staging import stage
from spokewise.models.velocity import VELOCITY_LAYOUT, add_velocity
from spokewise.operators.joins import broadcast_if_small
from spokewise.schemas import (
    BIKES_COL,
    INGEST_DATE_COL,
    DOCKS_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.folders import Location
from spokewise.sources.polls import get_partition_dates, filter_polled_between
from spokewise.sources.scratch import checkpoint_rows, create_scratch_dir
from spokewise.sources.sinks import overwrite_partitions
from spokewise.sources.tables import load_run_inputs, read_days_from, read_if_present

# Up to this many stations are looked up in older partitions by id, which skips most of their files.
MOST_LOOKED_UP = 1000
# The history is shuffled a second time, by day, only if its files would otherwise hold fewer rows.
FEWEST_FILE_ROWS = 10_000
_SOURCE_STATE_FILE = "_source_days.json"


def _stage_between(
    snapshots: DataFrame,
    start: datetime | None,
    end: datetime | None,
    settings: Settings,
) -> DataFrame:
    return stage(
        filter_polled_between(snapshots, start, end),
        replace(settings, lookback_days=None),
    )


def _would_write_small_files(snapshots: DataFrame) -> bool:
    """Check whether writing one file per shuffle partition and day would produce small files."""
    num_partitions = int(
        snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_count, day_count = snapshots.agg(
        F.count("*"), F.count_distinct(utc_date(POLL_TIME_COL))
    ).first()
    return row_count < FEWEST_FILE_ROWS * num_partitions * day_count


def write_velocity_history(
    snapshots: DataFrame, target: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Write the velocity of all staged rows, without a lookback limit, partitioned by UTC day."""
    velocity = add_velocity(_stage_between(snapshots, None, None, settings))
    num_splits = 32 if _would_write_small_files(snapshots) else 0
    overwrite_partitions(velocity, target, replace(VELOCITY_LAYOUT, pieces=num_splits))


def compute_velocity_from_day(
    snapshots: DataFrame, start_date: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute velocity rows from a UTC date onwards, exactly matching a full-history build.

    Nearly every station has its prior row on the previous day. Older days are scanned only for
    the stations that do not.
    """
    start = datetime.combine(start_date, time(0), timezone.utc)
    current_df = _stage_between(snapshots, start, None, settings)
    previous_day_df = _stage_between(
        snapshots, start - ONE_DAY, start - MICROSECOND, settings
    )
    older_df = _stage_between(snapshots, None, start - ONE_DAY - MICROSECOND, settings)

    current_stations, previous_day_stations = (
        df.select(STATION_COL).distinct() for df in (current_df, previous_day_df)
    )
    unmatched_stations = checkpoint_rows(
        current_stations.join(
            previous_day_stations.hint("merge"), STATION_COL, "left_anti"
        )
    )
    station_ids = [
        row[STATION_COL] for row in unmatched_stations.take(MOST_LOOKED_UP + 1)
    ]
    if len(station_ids) <= MOST_LOOKED_UP:
        older_df = older_df.filter(F.col(STATION_COL).isin(station_ids))
    else:
        older_df = older_df.join(
            broadcast_if_small(unmatched_stations), STATION_COL, "left_semi"
        )
    return add_velocity(current_df, earlier=previous_day_df.unionByName(older_df))


def _source_days(snapshots: DataFrame, as_of: datetime) -> dict[str, list[int]]:
    """Return a change-detection signature per landing table day: row count and file name hash.

    For a date-partitioned table, this reads little more than the file footers.
    """
    if INGEST_DATE_COL in snapshots.columns:
        day, files_hash = F.col(INGEST_DATE_COL), F.sum_distinct(
            F.hash("_metadata.file_name")
        )
    else:
        day, files_hash = utc_date(POLL_TIME_COL), F.lit(0)
    signatures = (
        filter_polled_between(snapshots, None, as_of)
        .groupBy(day)
        .agg(F.count("*"), files_hash)
    )
    return {str(day): signature for day, *signature in signatures.collect()}


def _read_source_state(state_file: Location) -> dict[str, list[int]]:
    """Read the daily signatures saved by the last refresh; empty if that write was interrupted."""
    try:
        return json.loads(state_file.read_text())
    except json.JSONDecodeError:
        return {}


def _filter_changed_days(df: DataFrame, target: str, start_date: date) -> DataFrame:
    """Keep the days from `start_date` onwards that are missing from the target or differ from it."""

    def compute_checksums(table: DataFrame) -> DataFrame:
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(28)"))
        return table.groupBy(POLL_TIME_COL).agg(F.count("*"), checksum)

    existing_df = read_days_from(df.sparkSession, target, dict(df.dtypes), start_date)
    return df.filter(
        utc_date(POLL_TIME_COL).isin(
            get_partition_dates(
                compute_checksums(df).subtract(compute_checksums(existing_df))
            )
        )
    )


def refresh_newest_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the latest poll's date partition and return the full velocity table.

    An empty target is first backfilled from the polls before the latest. Earlier partitions that
    gained rows since the last refresh, through late-arriving data or a missed run, are overwritten
    too, along with any partition whose prior rows they change. All other partitions are untouched.
    """
    target = target or create_scratch_dir(spark)
    snapshots, settings = load_run_inputs(
        spark, data_dir, replace(settings, lookback_days=None)
    )
    as_of_date = start_date = settings.as_of.astimezone(timezone.utc).date()
    state_file = Location(spark, target) / _SOURCE_STATE_FILE
    current_state = _source_days(snapshots, settings.as_of)
    if state_file.exists():
        previous_state = _read_source_state(state_file)
        changed_days = [
            day
            for day, signature in current_state.items()
            if signature != previous_state.get(day)
        ]
        start_date = min(map(date.fromisoformat, changed_days), default=as_of_date)
    else:
        prior_snapshots = filter_polled_between(
            snapshots, None, settings.as_of - MICROSECOND
        )
        write_velocity_history(prior_snapshots, target, settings)

    velocity = compute_velocity_from_day(snapshots, start_date, settings)
    if start_date < as_of_date:
        velocity = _filter_changed_days(velocity, target, start_date)
    overwrite_partitions(velocity, target, VELOCITY_LAYOUT)
    state_file.write_text(json.dumps(current_state), overwrite=True)
    return read_if_present(
        spark, target, {**dict(velocity.dtypes), INGEST_DATE_COL: "date"}
    ).select(
        STATION_COL,
        POLL_TIME_COL,
        BIKES_COL,
        DOCKS_COL,
        "prior_bikes_available",
        "prior_ingested_at_utc",
        VELOCITY_COL,
        MINUTES_TO_EMPTY_COL,
        "velocity_status",
        INGEST_DATE_COL,
        (F.col(INGEST_DATE_COL) == as_of_date).alias("refreshed"),
    )
