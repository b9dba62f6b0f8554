"""Data quality checks on the landing table, whose history was loaded without validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import utc_date
from spokewise.functions.conditions import first_match, holds
from spokewise.functions.stock import derived_columns, replace_nan_with_null
from spokewise.ingestion.validation import rejected_rows, valid_rows
from spokewise.schemas import (
    BIKES_COL,
    INGEST_DATE_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    SNAPSHOT_COLUMNS,
    STATION_COL,
    TOTAL_CAPACITY_COL,
)
from spokewise.session import run_concurrently
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import SNAPSHOT_LAYOUT, choose_copy_layout, publish
from spokewise.sources.tables import read_lookback_snapshots

SHARE_TOLERANCE = 1e-6


def stored_snapshot_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Split the history into `target/clean` and `target/quarantine`, and count validation errors.

    Returns one row per observed combination of day, column and problem.
    """
    target = target or create_scratch_dir(spark)
    snapshots = replace_nan_with_null(
        read_lookback_snapshots(spark, data_dir, settings).select(*SNAPSHOT_COLUMNS)
    )
    _, quarantine = run_concurrently(
        spark,
        lambda: publish(
            valid_rows(snapshots), f"{target}/clean", choose_copy_layout(snapshots)
        ),
        lambda: publish(
            rejected_rows(snapshots), f"{target}/quarantine", SNAPSHOT_LAYOUT
        ),
    )
    return (
        quarantine.select(
            utc_date(POLL_TIME_COL).alias(INGEST_DATE_COL),
            STATION_COL,
            F.inline("faults"),
        )
        .groupBy(INGEST_DATE_COL, "column_name", "problem")
        .agg(
            F.count("*").alias("failing_rows"),
            F.count_distinct(STATION_COL).alias("stations"),
        )
    )


def derived_column_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Count rows per day whose stored total, shares or low flags differ from recomputed values."""
    expected = F.struct(
        *[value.alias(name) for name, value in derived_columns().items()]
    )

    def is_mismatch(col_name: str) -> Column:
        return ~F.equal_null(col_name, f"expected.{col_name}")

    def is_share_mismatch(col_name: str) -> Column:
        is_close = (
            F.abs(F.col(col_name) - F.col(f"expected.{col_name}")) <= SHARE_TOLERANCE
        )
        return is_mismatch(col_name) & ~holds(is_close)

    total_mismatch = is_mismatch(TOTAL_CAPACITY_COL)
    share_mismatch = is_share_mismatch("availability_pct") | is_share_mismatch(
        "dock_pct"
    )
    flag_mismatch = is_mismatch(LOW_BIKES_COL) | is_mismatch(LOW_DOCKS_COL)
    return (
        replace_nan_with_null(read_lookback_snapshots(spark, data_dir, settings))
        .withColumn("expected", expected)
        .groupBy(utc_date(POLL_TIME_COL).alias(INGEST_DATE_COL))
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if(total_mismatch).alias("wrong_totals"),
            F.count_if(share_mismatch).alias("wrong_shares"),
            F.count_if(flag_mismatch).alias("wrong_flags"),
            F.count_if(total_mismatch | share_mismatch | flag_mismatch).alias(
                "wrong_rows"
            ),
        )
    )


def _row_hash() -> list[Column]:
    """Return a 128-bit row hash, as two 64-bit columns, to shuffle instead of the full row.

    `xxhash64` skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = [*SNAPSHOT_COLUMNS, *map(F.isnull, SNAPSHOT_COLUMNS)]
    return [
        F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")
    ]


def repeated_snapshot_keys(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Find duplicate (station, poll) keys and classify how their rows differ.

    The rows of a 'repeat' are exact duplicates, those of a 'conflict' differ in bikes or docks,
    and those of a 'variant' differ only in other columns.
    """

    def has_multiple_values(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return holds(F.min(col_name) < F.max(col_name)) | is_partly_null

    duplicate_cases = [
        ("repeat", F.count("*") == 1),
        ("conflict", has_multiple_values(BIKES_COL) | has_multiple_values(DOCKS_COL)),
    ]
    snapshots = read_lookback_snapshots(spark, data_dir, settings)
    versions = snapshots.groupBy(
        STATION_COL, POLL_TIME_COL, BIKES_COL, DOCKS_COL, *_row_hash()
    ).count()
    return (
        versions.groupBy(STATION_COL, POLL_TIME_COL)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            first_match(duplicate_cases, otherwise="variant").alias("kind"),
            F.min(BIKES_COL).alias("min_bikes"),
            F.max(BIKES_COL).alias("max_bikes"),
        )
        .filter(F.col("copies") > 1)
    )
