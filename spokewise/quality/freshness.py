"""Source freshness: the time elapsed since the landing table's latest poll."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.functions.clock import MICROSECOND, MINUTE, SECOND, elapsed, to_micros
from spokewise.functions.conditions import first_match
from spokewise.schemas import POLL_TIME_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.tables import read_latest_snapshots

WARN_AFTER = 30 * MINUTE
ERROR_AFTER = 60 * MINUTE

MORNING_REVIEW_SETTINGS = Settings(
    as_of=datetime(2023, 1, 31, 15, 30, tzinfo=timezone.utc)
)


def freshness_status(last_poll: ColumnOrName, checked_at: ColumnOrName) -> Column:
    """Classify the last poll's age as 'pass', 'warn' or 'error'. A null `last_poll` is an error."""
    age_micros = elapsed(last_poll, checked_at, MICROSECOND)
    status_rules = [
        ("pass", age_micros <= to_micros(WARN_AFTER)),
        ("warn", age_micros <= to_micros(ERROR_AFTER)),
    ]
    return first_match(status_rules, otherwise="error")


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the latest poll's time, age and status at `as_of` (default: now)."""
    checked_at = settings.as_of or datetime.now(timezone.utc)
    latest_poll = read_latest_snapshots(spark, data_dir).agg(
        F.lit(checked_at).alias("checked_at"),
        F.max(POLL_TIME_COL).alias("last_loaded_at"),
    )
    return latest_poll.withColumns(
        {
            "age_seconds": elapsed("last_loaded_at", "checked_at", SECOND),
            "status": freshness_status("last_loaded_at", "checked_at"),
        }
    )


def freshness_at_morning_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the freshness check at a fixed timestamp so that the report is reproducible."""
    return source_freshness(spark, data_dir, MORNING_REVIEW_SETTINGS)
