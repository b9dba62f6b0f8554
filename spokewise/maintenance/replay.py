"""Replay: upsert archived documents into the history to backfill failed loads and fix bad ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.stock import replace_nan_with_null
from spokewise.ingestion.enrichment import snapshot_rows
from spokewise.ingestion.load import enrich_feeds, read_feeds
from spokewise.ingestion.validation import valid_rows
from spokewise.operators.joins import broadcast_if_small
from spokewise.schemas import (
    INGEST_DATE_COL,
    POLL_TIME_COL,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_TYPES,
    STATION_COL,
)
from spokewise.sources.journal import Journal, copy_history
from spokewise.sources.polls import get_partition_dates
from spokewise.sources.scratch import checkpoint_rows, create_scratch_dir
from spokewise.sources.sinks import COPY_LAYOUT, SNAPSHOT_LAYOUT
from spokewise.sources.tables import SNAPSHOTS, read_if_present, table_path

_KEY = [STATION_COL, POLL_TIME_COL]
_ACTION = "merge_action"


def _deduplicate_snapshots(df: DataFrame) -> DataFrame:
    """Keep the latest feed update per station and poll, breaking ties by lowest column values."""
    newest_first = F.struct(-F.unix_micros("feed_last_updated_utc"), *SNAPSHOT_COLUMNS)
    latest = df.groupBy(*_KEY).agg(F.min(newest_first).alias("row"))
    return latest.select("row.*").select(*SNAPSHOT_COLUMNS)


def _read_history(spark: SparkSession, target: str) -> DataFrame:
    types = {**SNAPSHOT_TYPES, INGEST_DATE_COL: "date"}
    return replace_nan_with_null(
        read_if_present(spark, table_path(target, SNAPSHOTS), types)
    )


def _split_by_polls(df: DataFrame, polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that belong to `polls` and the remaining rows."""
    return df.join(polls, POLL_TIME_COL, "left_semi"), df.join(
        polls, POLL_TIME_COL, "left_anti"
    )


def merge_snapshots(updates: DataFrame, target: str) -> DataFrame:
    """Upsert rows into the target's landing table and return it with a `merge_action` column.

    Each incoming row replaces all existing rows for its station and poll. Only the affected date
    partitions are rewritten, and only existing rows of the affected polls are shuffled.
    `merge_action` is not persisted.
    """
    spark = updates.sparkSession
    journal = Journal(spark, target)
    journal.recover()
    source = checkpoint_rows(_deduplicate_snapshots(updates))
    is_affected = F.col(INGEST_DATE_COL).isin(get_partition_dates(source))
    polls = broadcast_if_small(checkpoint_rows(source.select(POLL_TIME_COL).distinct()))
    existing, other_polls = _split_by_polls(
        _read_history(spark, target).filter(is_affected), polls
    )

    source_keys = broadcast_if_small(source.select(*_KEY))
    matched_keys = (
        existing.join(source_keys, _KEY, "left_semi")
        .groupBy(*_KEY)
        .agg(F.lit("updated").alias(_ACTION))
    )
    actions = source.select(*_KEY).join(matched_keys.hint("merge"), _KEY, "left")
    actions = checkpoint_rows(actions.fillna({_ACTION: "inserted"}))
    replayed = source.unionByName(
        existing.drop(INGEST_DATE_COL).join(source_keys, _KEY, "left_anti")
    )
    updated_partitions = SNAPSHOT_LAYOUT.arrange(replayed).unionByName(other_polls)
    journal.replace_days({SNAPSHOTS: (updated_partitions, COPY_LAYOUT)})

    replayed, other_polls = _split_by_polls(_read_history(spark, target), polls)
    with_actions = replayed.join(broadcast_if_small(actions), _KEY, "left")
    merged = with_actions.unionByName(other_polls, allowMissingColumns=True)
    return merged.select(*SNAPSHOT_COLUMNS, _ACTION).fillna({_ACTION: "kept"})


def replay_documents(
    status: DataFrame, information: DataFrame, target: str
) -> DataFrame:
    """Validate landed or archived documents and merge the valid rows into `target`."""
    return merge_snapshots(
        valid_rows(snapshot_rows(enrich_feeds(status, information))), target
    )


def replay_merge_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the landed documents into a copy of the history, and return the merged table."""
    target = target or create_scratch_dir(spark)
    copy_history(spark, data_dir, target)
    return replay_documents(*read_feeds(spark, data_dir), target)
