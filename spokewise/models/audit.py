"""Ingestion audit: hourly checks of polling frequency and station coverage.

The audit reads the landing table rather than staging, because few stations are renting at night
and that must not be reported as a feed outage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import LocalTime, hour_start
from spokewise.functions.conditions import first_match
from spokewise.functions.rounding import rounded_ratio
from spokewise.functions.stock import is_stale
from spokewise.models.staging import is_closed
from spokewise.schemas import POLL_TIME_COL, STATION_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import resolve_as_of, filter_polled_between
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.sinks import Layout, publish_job_table, read_published
from spokewise.sources.tables import load_run_inputs

AUDIT_LAYOUT = Layout(("audit_date",), ("audit_hour",))

# Minimum poll count and percentage of expected stations for a completed hour to be healthy.
MIN_POLLS_PER_HOUR = 2
MIN_COVERAGE_PERCENT = 90

UNHEALTHY_STATUSES = ("gap", "low_coverage")
AUDIT_STATUSES = ("in_progress", *UNHEALTHY_STATUSES, "system_closed", "healthy")


def _count_hourly_stations_and_polls(
    snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """Count stations and polls per local hour, deduplicating each first to keep shuffles small."""
    hour = LocalTime(POLL_TIME_COL, settings.time_zone).hour_number.alias("hour")
    station_counts = (
        snapshots.groupBy(hour, STATION_COL)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_stale()).alias("stale_rows"),
            F.bool_or("is_renting").alias("is_renting"),
        )
        .groupBy("hour")
        .agg(
            F.count("*").alias("stations_observed"),
            F.count_if("is_renting").alias("stations_renting"),
            rounded_ratio(F.sum("stale_rows"), F.sum("rows")).alias(
                "stale_reading_rate"
            ),
        )
    )
    poll_counts = (
        snapshots.select(POLL_TIME_COL)
        .distinct()
        .groupBy(hour)
        .agg(
            F.count("*").alias("actual_polls"),
            F.bool_and(is_closed(settings)).alias("is_system_closed"),
        )
    )
    return station_counts.join(poll_counts, "hour").withColumn(
        "audit_hour_start", hour_start("hour")
    )


def audit_hours(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit each local hour with data in the lookback window. The current hour is `in_progress`."""
    settings = resolve_as_of(settings, snapshots)
    recent = filter_polled_between(snapshots, settings.lookback_start, settings.as_of)
    hourly_counts = checkpoint_rows(_count_hourly_stations_and_polls(recent, settings))
    hourly_counts = hourly_counts.withColumn(
        "expected_stations", hourly_counts.agg(F.max("stations_observed")).scalar()
    )

    run_at = F.lit(settings.as_of)
    expected_polls = F.lit(settings.polls_per_hour).cast("bigint")
    start = F.col("audit_hour_start")
    in_progress = F.col("hour") == LocalTime(run_at, settings.time_zone).hour_number
    has_gap = (F.col("actual_polls") < MIN_POLLS_PER_HOUR) & ~in_progress
    observed = F.col("stations_observed")
    expected = F.col("expected_stations")
    has_low_coverage = observed * 100 < expected * MIN_COVERAGE_PERCENT
    status_conditions = (
        in_progress,
        has_gap,
        has_low_coverage,
        F.col("is_system_closed"),
    )
    return hourly_counts.select(
        start.cast("date").alias("audit_date"),
        F.hour(start).cast("bigint").alias("audit_hour"),
        start,
        "actual_polls",
        expected_polls.alias("expected_polls"),
        observed,
        "stations_renting",
        expected,
        rounded_ratio("actual_polls", expected_polls).alias("poll_completion_rate"),
        rounded_ratio(observed, expected).alias("coverage_pct"),
        "stale_reading_rate",
        "is_system_closed",
        in_progress.alias("is_in_progress"),
        has_gap.alias("gap_detected"),
        has_low_coverage.alias("low_coverage_detected"),
        # Staleness is reported but never flagged; the column remains because dashboards read it.
        F.lit(False).alias("high_staleness_detected"),
        F.when(~in_progress, ~(has_gap | has_low_coverage)).alias("hour_is_healthy"),
        first_match(zip(AUDIT_STATUSES, status_conditions), otherwise="healthy").alias(
            "audit_status"
        ),
        run_at.alias("run_at"),
    )


def ingestion_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the hourly audit table of polling frequency and station coverage."""
    audit = audit_hours(*load_run_inputs(spark, data_dir, settings))
    return publish_job_table(target, "ingestion_audit", audit, AUDIT_LAYOUT)


def get_unhealthy_hours(
    audit: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the hours with polling gaps or low coverage on the audit run's local date."""
    is_today = F.col("audit_date") == LocalTime("run_at", settings.time_zone).date
    return audit.filter(
        is_today & F.col("audit_status").isin(*UNHEALTHY_STATUSES)
    ).select(
        "audit_date",
        "audit_hour",
        "actual_polls",
        "stations_observed",
        "expected_stations",
        "coverage_pct",
        "audit_status",
    )


def unhealthy_hours_today(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    models: str | None = None,
) -> DataFrame:
    """Return today's hours with polling gaps or low station coverage, for monitoring.

    If a `models` directory is given, read the published audit instead of the landing table.
    """
    if models:
        return get_unhealthy_hours(
            read_published(spark, f"{models}/ingestion_audit"), settings
        )
    return get_unhealthy_hours(
        audit_hours(*load_run_inputs(spark, data_dir, settings)), settings
    )
