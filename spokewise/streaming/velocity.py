"""Streaming station velocity, stored as a change log so each batch writes only changed rows.

A late-arriving reading changes the velocity of the next reading, so the batch logs a new version of
that row. Partitions older than the compaction delay are compacted to one version per row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import MINUTE, ONE_DAY, elapsed
from spokewise.functions.flow import minutes_to_empty, rate_per_minute
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.previous_row import (
    PREVIOUS_COL,
    find_hot_keys,
    with_previous_row,
)
from spokewise.operators.running import top_n_per_key
from spokewise.reports.readings import readings
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
)
from spokewise.sources.live_tables import LiveTableWriter, find_live_table
from spokewise.sources.polls import filter_polled_between, get_time_span
from spokewise.sources.scratch import cached, create_scratch_dir
from spokewise.sources.tables import SNAPSHOTS, stream_table
from spokewise.streaming.batches import start_job
from spokewise.streaming.change_log import ChangeLog

# Compact a partition this long after its day ends. Later rows are still accepted and compacted.
COMPACTION_DELAY = 2 * ONE_DAY

_PRIOR_POLL = "prior_ingested_at_utc"
_PRIOR_BIKES = "prior_bikes_available"
_VALUE_TYPES = {BIKES_COL: "bigint", _PRIOR_POLL: "timestamp", _PRIOR_BIKES: "bigint"}
_READING_COLUMNS = (STATION_COL, POLL_TIME_COL, BIKES_COL)


def _open_change_log(spark: SparkSession, target: str) -> ChangeLog:
    return ChangeLog(spark, f"{target}/changes", _VALUE_TYPES)


def _with_prior_reading(df: DataFrame, hot_keys: list) -> DataFrame:
    prior = F.col(PREVIOUS_COL)
    return with_previous_row(
        df, STATION_COL, (POLL_TIME_COL, BIKES_COL), (), hot_keys
    ).select(
        *df.columns,
        prior[POLL_TIME_COL].alias(_PRIOR_POLL),
        prior[BIKES_COL].alias(_PRIOR_BIKES),
    )


def _compute_changes(
    new_readings: DataFrame, log_df: DataFrame, last_readings: DataFrame, hot_keys: list
) -> DataFrame:
    """Return the rows inserted or updated by merging new readings into the change log.

    Only rows at or after a station's earliest new reading can change. The preceding reading is
    either in one of those rows' prior columns or in `last_readings`, so no extra lookup is needed.
    """
    start_times = broadcast_if_small(
        new_readings.groupBy(STATION_COL).agg(F.min(POLL_TIME_COL).alias("start"))
    )
    existing_df = (
        log_df.join(start_times, STATION_COL)
        .filter(F.col(POLL_TIME_COL) >= F.col("start"))
        .drop("start")
    )
    affected_readings = new_readings.union(existing_df.select(*_READING_COLUMNS))
    prior_readings = last_readings.union(
        existing_df.select(STATION_COL, _PRIOR_POLL, _PRIOR_BIKES).dropna()
    )
    merged_readings = (
        affected_readings.withColumn("is_open", F.lit(True))
        .unionByName(prior_readings, allowMissingColumns=True)
        .groupBy(STATION_COL, POLL_TIME_COL)
        .agg(F.min(BIKES_COL).alias(BIKES_COL), F.some("is_open").alias("is_open"))
    )
    return (
        _with_prior_reading(merged_readings, hot_keys)
        .filter("is_open")
        .drop("is_open")
        .subtract(existing_df)
    )


def start_velocity(
    snapshots: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Pair each incoming reading with its station's previous reading, across batch boundaries."""
    change_log = _open_change_log(snapshots.sparkSession, target)
    last_readings_writer = LiveTableWriter(f"{target}/last_readings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(readings(batch_df).select(*_READING_COLUMNS)) as new_readings:
            span = get_time_span(new_readings)
            if span is None:
                return
            hot_keys = find_hot_keys(new_readings, STATION_COL)
            last_readings = find_live_table(
                batch_df.sparkSession, last_readings_writer.path, before=batch_id
            )
            if last_readings is None:
                changes, candidates = (
                    _with_prior_reading(new_readings, hot_keys),
                    new_readings,
                )
            else:
                days = [day for day in change_log.days() if day >= span.first.date()]
                log_df = change_log.read(batch_df.sparkSession, days, batch_id)
                log_df = filter_polled_between(log_df, span.first, None)
                changes = _compute_changes(
                    new_readings, log_df, last_readings, hot_keys
                )
                candidates = new_readings.union(last_readings)
            change_log.append(changes, batch_id)
            change_log.fold(
                batch_df.sparkSession,
                change_log.days()[-1] - COMPACTION_DELAY,
                batch_id,
            )
            latest_per_station = top_n_per_key(
                candidates, [STATION_COL], [F.desc(POLL_TIME_COL), BIKES_COL], 1
            )
            last_readings_writer.publish(
                latest_per_station.select(*_READING_COLUMNS), version=batch_id
            )

    inventory_df = snapshots.select(
        STATION_COL, POLL_TIME_COL, BIKES_COL, DOCKS_COL, "is_installed", "is_renting"
    )
    return start_job(inventory_df, process_batch, target, every)


def read_velocity(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per reading, with its velocity and minutes to empty."""
    velocity = rate_per_minute(
        BIKES_COL, _PRIOR_BIKES, elapsed(_PRIOR_POLL, POLL_TIME_COL, MINUTE)
    )
    change_log = _open_change_log(spark, target)
    return (
        change_log.read(spark, change_log.days())
        .select(*_READING_COLUMNS, _PRIOR_POLL, velocity.alias(VELOCITY_COL))
        .withColumn(MINUTES_TO_EMPTY_COL, minutes_to_empty(BIKES_COL, VELOCITY_COL))
    )


def stream_station_velocity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each station's depletion velocity and time to empty as snapshots arrive."""
    target = target or create_scratch_dir(spark)
    start_velocity(
        stream_table(spark, data_dir, SNAPSHOTS), target, every
    ).awaitTermination()
    return read_velocity(spark, target)
