"""File extract: write each poll's valid rows to a timestamped Parquet partition and report on them."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import SECOND, period_start, utc_wall_time
from spokewise.functions.stock import is_operating
from spokewise.ingestion.enrichment import snapshot_rows
from spokewise.ingestion.load import enrich_feeds, read_feeds, summarize, with_retries
from spokewise.ingestion.validation import is_valid, rejected_rows, valid_rows
from spokewise.reports.polls import rank_emptiest_and_fullest
from spokewise.schemas import LOW_BIKES_COL, LOW_DOCKS_COL, POLL_TIME_COL, STATION_COL
from spokewise.session import run_concurrently
from spokewise.sources.scratch import cached, checkpoint_rows, create_scratch_dir
from spokewise.sources.sinks import Layout, overwrite_partitions, publish

logger = logging.getLogger(__name__)

MAX_LOGGED_REJECTS = 20
_LAYOUT = Layout(("snapshot_name",), (POLL_TIME_COL, STATION_COL), pieces=1)


def _snapshot_name() -> Column:
    """Build the snapshot name from the UTC poll time, e.g. snapshot_20230131T150007Z."""
    poll_time = utc_wall_time(period_start(POLL_TIME_COL, SECOND)).cast("string")
    return F.concat(F.lit("snapshot_"), F.translate(poll_time, " -:", "T"), F.lit("Z"))


def summary(rows: DataFrame) -> DataFrame:
    """Return summary counts for each snapshot with at least one valid row."""
    count_conditions = {
        "total_stations": F.col("is_valid"),
        "stations_offline": F.col("is_valid") & ~is_operating(),
        "critical_bike_shortage": F.col("is_valid") & F.col(LOW_BIKES_COL),
        "critical_dock_shortage": F.col("is_valid") & F.col(LOW_DOCKS_COL),
        "rejected_rows": ~F.col("is_valid"),
    }
    return (
        rows.withColumn("is_valid", is_valid())
        .groupBy(_snapshot_name().alias("snapshot_name"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .filter("total_stations > 0")
    )


def poll_report(rows: DataFrame) -> DataFrame:
    """Join each snapshot's summary to its emptiest and fullest stations (side 'none' if unmatched)."""
    valid = valid_rows(rows).withColumn(
        POLL_TIME_COL, period_start(POLL_TIME_COL, SECOND)
    )
    ranked = (
        rank_emptiest_and_fullest(valid)
        .withColumn("snapshot_name", _snapshot_name())
        .drop(POLL_TIME_COL)
    )
    return (
        summary(rows)
        .join(ranked, "snapshot_name", "left")
        .fillna({"side": "none", "place": 0})
    )


def extract_snapshots(
    status: DataFrame,
    information: DataFrame,
    output_dir: str | None,
    save: bool = True,
    report_fn: Callable[[DataFrame], DataFrame] = summary,
) -> DataFrame:
    """Validate landed documents, save one snapshot per poll and return a report on all rows.

    Snapshots are written to `output_dir/snapshots`, overwriting partitions with the same name.
    Rejected rows are published to `output_dir/rejected_rows`, and the first few are logged. If
    `save` is false, nothing is written to `output_dir`.
    """
    if save and not output_dir:
        raise ValueError(
            "an extract needs an output folder, unless saving is switched off"
        )
    with cached(enrich_feeds(status, information)) as enriched:
        rows = snapshot_rows(enriched)
        if summarize(enriched, dry_run=not save).validation_errors:
            for station, error in (
                rejected_rows(rows)
                .select(STATION_COL, "error")
                .take(MAX_LOGGED_REJECTS)
            ):
                logger.warning("station %r is rejected: %s", station, error)
        valid = valid_rows(rows).withColumn("snapshot_name", _snapshot_name())

        def write_outputs() -> None:
            run_concurrently(
                status.sparkSession,
                lambda: overwrite_partitions(valid, f"{output_dir}/snapshots", _LAYOUT),
                lambda: publish(
                    rejected_rows(rows).drop("faults"), f"{output_dir}/rejected_rows"
                ),
            )

        if save:
            with_retries(write_outputs, output_dir)
        return checkpoint_rows(report_fn(rows))


def extract_snapshot_folders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each poll in the landed documents as a Parquet snapshot and return summary counts."""
    target = target or create_scratch_dir(spark)
    return extract_snapshots(*read_feeds(spark, data_dir), target).drop("rejected_rows")


def extract_poll_report(
    spark: SparkSession, data_dir: str, target: str | None = None, save: bool = True
) -> DataFrame:
    """Extract every poll, and report its counts, rejects and five emptiest and fullest stations."""
    target = target or create_scratch_dir(spark)
    return extract_snapshots(*read_feeds(spark, data_dir), target, save, poll_report)
