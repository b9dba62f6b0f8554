"""Streaming ingestion monitoring: the hourly audit and freshness alarms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import HOUR, SECOND, elapsed, period_start, utc_date
from spokewise.functions.stock import is_stale
from spokewise.models.audit import MIN_POLLS_PER_HOUR
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.running import with_running_aggregate
from spokewise.quality.freshness import freshness_status
from spokewise.schemas import POLL_TIME_COL, STATION_COL
from spokewise.sources.live_tables import LiveTableWriter, read_live_table
from spokewise.sources.polls import get_partition_dates
from spokewise.sources.scratch import cached, checkpoint_rows, create_scratch_dir
from spokewise.sources.tables import SNAPSHOTS, read_days, stream_table
from spokewise.streaming.batches import (
    BATCH_PARTITIONS,
    append_batch,
    start_job,
    merge_with_published,
)
from spokewise.streaming.rewrites import stream_append_only_snapshots
from spokewise.tuning import (
    MAX_PARTITION_BYTES_KEY,
    ADVISORY_PARTITION_SIZE_KEY,
    limit_task_size,
)

_HOUR_COL = "hour_start_utc"
_PARTIAL_AGGREGATE_TYPES = {
    STATION_COL: "string",
    POLL_TIME_COL: "timestamp",
    "rows": "bigint",
    "stale_rows": "bigint",
    "is_renting": "boolean",
    **BATCH_PARTITIONS,
}


def _compute_partial_aggregates(batch_df: DataFrame) -> DataFrame:
    """Aggregate a batch to one row per poll (with a null station) and one per station and hour.

    Partial aggregates from different batches can be merged and still give exact distinct counts.
    """
    return (
        batch_df.withColumn(_HOUR_COL, period_start(POLL_TIME_COL, HOUR))
        .groupingSets(
            [[POLL_TIME_COL], [_HOUR_COL, STATION_COL]],
            POLL_TIME_COL,
            _HOUR_COL,
            STATION_COL,
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_stale").alias("stale_rows"),
            F.bool_or("is_renting").alias("is_renting"),
        )
        .withColumn(POLL_TIME_COL, F.coalesce(POLL_TIME_COL, _HOUR_COL))
        .drop(_HOUR_COL)
    )


def _merge_hourly_counts(partial_aggregates: DataFrame) -> DataFrame:
    is_poll_row = F.isnull(STATION_COL)
    return (
        partial_aggregates.groupBy(_HOUR_COL, POLL_TIME_COL, STATION_COL)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("stale_rows").alias("stale_rows"),
            F.bool_or("is_renting").alias("is_renting"),
        )
        .groupBy(_HOUR_COL)
        .agg(
            F.sum(F.when(is_poll_row, F.col("rows"))).alias("snapshot_rows"),
            F.sum(F.when(is_poll_row, F.col("stale_rows"))).alias("stale_rows"),
            F.count_if(is_poll_row).alias("actual_polls"),
            F.count(STATION_COL).alias("stations_observed"),
            F.count_if(~is_poll_row & F.col("is_renting")).alias("stations_renting"),
        )
    )


def start_hourly_audit(
    snapshots: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the hourly audit, recomputing only the hours present in each batch."""
    aggregates_path = f"{target}/tallies"
    writer = LiveTableWriter(f"{target}/hourly_audit")

    def update_audit(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(_compute_partial_aggregates(batch_df), aggregates_path, batch_id)
        affected_hours = checkpoint_rows(
            batch_df.select(
                period_start(POLL_TIME_COL, HOUR).alias(_HOUR_COL)
            ).distinct()
        )
        partial_aggregates = (
            read_days(
                batch_df.sparkSession,
                aggregates_path,
                _PARTIAL_AGGREGATE_TYPES,
                get_partition_dates(affected_hours, _HOUR_COL),
            )
            .withColumn(_HOUR_COL, period_start(POLL_TIME_COL, HOUR))
            .join(broadcast_if_small(affected_hours), _HOUR_COL, "left_semi")
        )
        hourly_df = checkpoint_rows(
            merge_with_published(
                _merge_hourly_counts(partial_aggregates), writer.path, [_HOUR_COL]
            )
        )
        is_in_progress = F.col(_HOUR_COL) == hourly_df.agg(F.max(_HOUR_COL)).scalar()
        has_gap = (F.col("actual_polls") < MIN_POLLS_PER_HOUR) & ~is_in_progress
        writer.publish(
            hourly_df.withColumns(
                {"is_in_progress": is_in_progress, "gap_detected": has_gap}
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate rows take about a byte on disk, so a default-sized task would get many millions.
        spark = batch_df.sparkSession
        with limit_task_size(spark, ADVISORY_PARTITION_SIZE_KEY), limit_task_size(
            spark, MAX_PARTITION_BYTES_KEY
        ):
            update_audit(batch_df, batch_id)

    audit_input = snapshots.select(
        STATION_COL, POLL_TIME_COL, "is_renting", is_stale().alias("is_stale")
    )
    return start_job(audit_input, process_batch, target, every)


def read_hourly_audit(spark: SparkSession, target: str) -> DataFrame:
    return read_live_table(spark, f"{target}/hourly_audit")


def start_freshness_alarms(
    snapshots: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the alarm table. State holds one row per poll, so late polls can retract alarms."""
    polls = (
        snapshots.groupBy(POLL_TIME_COL).count().withColumn("source", F.lit(SNAPSHOTS))
    )
    writer = LiveTableWriter(f"{target}/freshness_alarms")

    def publish_alarms(all_polls: DataFrame, _: int) -> None:
        with cached(all_polls):
            polls_with_previous = with_running_aggregate(
                all_polls,
                "last_poll_utc",
                F.max,
                POLL_TIME_COL,
                ["source"],
                [POLL_TIME_COL],
                bucket=utc_date(POLL_TIME_COL),
            )
            gaps = polls_with_previous.filter(F.isnotnull("last_poll_utc")).select(
                "last_poll_utc",
                F.col(POLL_TIME_COL).alias("resumed_at_utc"),
                elapsed("last_poll_utc", POLL_TIME_COL, SECOND).alias("silent_seconds"),
                freshness_status("last_poll_utc", POLL_TIME_COL).alias("level"),
            )
            writer.publish(gaps.filter("level != 'pass'"))

    return start_job(polls, publish_alarms, target, every, output_mode="complete")


def read_freshness_alarms(spark: SparkSession, target: str) -> DataFrame:
    return read_live_table(spark, f"{target}/freshness_alarms")


def stream_hourly_audit(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count polls, stations and stale rows per UTC hour as snapshots arrive."""
    target = target or create_scratch_dir(spark)
    snapshots = stream_append_only_snapshots(spark, data_dir, target)
    start_hourly_audit(snapshots, target, every).awaitTermination()
    return read_hourly_audit(spark, target)


def stream_freshness_alarms(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag polling gaps over 30 minutes as warnings and gaps over an hour as errors."""
    target = target or create_scratch_dir(spark)
    snapshots = stream_table(spark, data_dir, SNAPSHOTS)
    start_freshness_alarms(snapshots, target, every).awaitTermination()
    return read_freshness_alarms(spark, target)
