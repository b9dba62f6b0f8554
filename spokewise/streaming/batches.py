"""Helpers for starting streaming jobs and writing micro-batches idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.running import top_n_per_key
from spokewise.schemas import INGEST_DATE_COL, POLL_TIME_COL, STATION_COL
from spokewise.sources.live_tables import LiveTableWriter, find_live_table
from spokewise.sources.sinks import Layout, overwrite_partitions
from spokewise.streaming.rewrites import check_source_not_rewritten

BATCH_ID_COL = "batch_id"
# Partition columns of tables written by `append_batch`; add these to the table's schema.
BATCH_PARTITIONS = {INGEST_DATE_COL: "date", BATCH_ID_COL: "bigint"}
_BATCH_LAYOUT = Layout(tuple(BATCH_PARTITIONS), (STATION_COL, POLL_TIME_COL), pieces=32)

BatchWriter = Callable[[DataFrame, int], object]


def trigger(every: str | None) -> dict:
    """Return trigger options for an interval such as "1 minute", or `availableNow` if unset."""
    return {"processingTime": every} if every else {"availableNow": True}


def start_job(
    stream_df: DataFrame,
    process_batch: BatchWriter,
    target: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch of `stream_df`, checkpointing under `target`.

    Spark cannot push filters or projections down from `foreachBatch`, so apply them to `stream_df`.
    """

    def check_and_process(batch_df: DataFrame, batch_id: int) -> None:
        check_source_not_rewritten(batch_df.sparkSession, target)
        process_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(check_and_process)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger(every))
        .start()
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a date-partitioned table. A retried batch overwrites its own partitions."""
    overwrite_partitions(
        df.withColumn(BATCH_ID_COL, F.lit(batch_id)), path, _BATCH_LAYOUT
    )


def merge_with_published(
    changes: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Return the published table's rows with `changes` upserted by key.

    `changes` is evaluated only once, which matters when evaluating it updates streaming state.
    """
    published_df = find_live_table(changes.sparkSession, path)
    if published_df is None:
        return changes
    combined_df = changes.withColumn("_age", F.lit(0)).union(
        published_df.select(*changes.columns, F.lit(1))
    )
    return top_n_per_key(combined_df, keys, ["_age"], 1).select(*changes.columns)


def make_upsert_writer(path: str, *keys: str) -> BatchWriter:
    """Return a writer that upserts batches by key into a table small enough to rewrite in full."""
    writer = LiveTableWriter(path, Layout(cluster_by=keys))
    return lambda changes, _: writer.publish(merge_with_published(changes, path, keys))
