"""Streaming ingestion and snapshot deduplication."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import EPOCH, utc_date
from spokewise.functions.conditions import holds
from spokewise.ingestion.load import load_documents, read_loaded
from spokewise.operators.previous_row import find_hot_keys
from spokewise.operators.running import top_n_per_key
from spokewise.schemas import (
    INGEST_DATE_COL,
    POLL_TIME_COL,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_TYPES,
    STATION_COL,
)
from spokewise.sources.polls import (
    get_partition_dates,
    filter_polled_between,
    get_time_span,
)
from spokewise.sources.scratch import cached, create_scratch_dir
from spokewise.sources.sinks import COPY_LAYOUT, SNAPSHOT_LAYOUT
from spokewise.sources.tables import (
    INFORMATION_FEED,
    SNAPSHOTS,
    STATUS_FEED,
    read_days,
    read_documents,
    repartition_small_input,
    list_partition_dates,
    stream_table,
    table_path,
)
from spokewise.streaming.batches import start_job

# The key matches the table's sort order, so deduplication and the write share a single sort.
_DEDUP_KEY = [INGEST_DATE_COL, STATION_COL, POLL_TIME_COL]


def start_loading(
    status_df: DataFrame,
    read_information: Callable[[SparkSession], DataFrame],
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and load each micro-batch of status documents.

    Station information is reloaded for every batch, so new stations do not require a restart.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_documents(
            repartition_small_input(batch_df),
            read_information(batch_df.sparkSession),
            target,
        )

    return start_job(status_df, load_batch, target, every)


def _read_overlapping_snapshots(batch_df: DataFrame, path: str) -> DataFrame:
    """Read the stored snapshots within the batch's date partitions and time range."""
    with cached(batch_df.select(POLL_TIME_COL).distinct()) as polls:
        days = get_partition_dates(polls)
        span = get_time_span(polls) or (EPOCH, EPOCH)
    return filter_polled_between(
        read_days(batch_df.sparkSession, path, SNAPSHOT_TYPES, days), *span
    )


def _deduplicate_new_rows(df: DataFrame) -> DataFrame:
    """Return the first row for each key that is not already stored, in the table's sort order."""
    deduplicated_df = top_n_per_key(
        df, _DEDUP_KEY, ["_is_new", "feed_last_updated_utc"], 1
    ).filter("_is_new")
    return replace(SNAPSHOT_LAYOUT, pieces=0).arrange(
        deduplicated_df.select(*SNAPSHOT_COLUMNS, INGEST_DATE_COL)
    )


def start_deduplication(
    snapshots: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append the first row for each station and poll to the target's landing table.

    Rows are deduplicated against the table itself, so duplicates are caught however late they
    arrive. Unsorted rows are repartitioned by date and station, which produces compact files.
    Only hot keys are sorted and deduplicated before the shuffle, then distributed by poll.
    """
    path = table_path(target, SNAPSHOTS)

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        df = batch_df.withColumn("_is_new", F.lit(True))
        if list_partition_dates(batch_df.sparkSession, path):
            existing_keys = _read_overlapping_snapshots(batch_df, path).select(
                *_DEDUP_KEY, F.lit(False).alias("_is_new")
            )
            df = df.unionByName(existing_keys.dropna(), allowMissingColumns=True)
        is_hot_key = holds(
            F.col(STATION_COL).isin(find_hot_keys(batch_df, STATION_COL))
        )
        non_skewed_df = _deduplicate_new_rows(
            df.filter(~is_hot_key).repartition(INGEST_DATE_COL, STATION_COL)
        )
        new_df = non_skewed_df.unionByName(_deduplicate_new_rows(df.filter(is_hot_key)))
        COPY_LAYOUT.write(new_df, path, "append")

    return start_job(
        snapshots.withColumn(INGEST_DATE_COL, utc_date(POLL_TIME_COL)),
        append_new_rows,
        target,
        every,
    )


def stream_load_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich, validate and append the landed status documents as a stream."""
    target = target or create_scratch_dir(spark)
    start_loading(
        stream_table(spark, data_dir, STATUS_FEED),
        lambda session: read_documents(session, data_dir, INFORMATION_FEED),
        target,
        every,
    ).awaitTermination()
    return read_loaded(spark, target)


def stream_deduplicate_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the stream to exactly one snapshot per station and poll."""
    target = target or create_scratch_dir(spark)
    start_deduplication(
        stream_table(spark, data_dir, SNAPSHOTS), target, every
    ).awaitTermination()
    return read_loaded(spark, target)
