"""Dispatch queue for the rebalancing crews."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import MINUTE
from spokewise.models.alerts import get_latest_zoned_rows, generate_alerts
from spokewise.models.staging import stage
from spokewise.operators.running import with_rank
from spokewise.plans.marts import get_build_time
from spokewise.schemas import MINUTES_TO_EMPTY_COL, POLL_TIME_COL, STATION_COL, ZONE_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import filter_polled_between
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.sinks import read_published
from spokewise.sources.tables import load_run_inputs

QUEUED_SEVERITIES = ("critical", "high")
MAX_ALERT_AGE = 30 * MINUTE


def queue_alerts(alerts: DataFrame, now: datetime) -> DataFrame:
    """Rank the alert mart's critical and high alerts by minutes to empty, excluding stale ones."""
    output_cols = (
        STATION_COL,
        "name",
        "lat",
        "lon",
        ZONE_COL,
        POLL_TIME_COL,
        "alert_type",
        "alert_severity",
    )
    urgent = checkpoint_rows(
        filter_polled_between(alerts, now - MAX_ALERT_AGE, None)
        .filter(F.col("alert_severity").isin(*QUEUED_SEVERITIES))
        .select(*output_cols, MINUTES_TO_EMPTY_COL, "dispatch_priority_score")
    )
    ranked = with_rank(urgent, "queue_rank", POLL_TIME_COL, MINUTES_TO_EMPTY_COL)
    return ranked.select("queue_rank", *urgent.columns)


def dispatch_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    models: str | None = None,
) -> DataFrame:
    """Return recent critical and high alerts, ranked by how soon each station will be empty.

    If a `models` directory is given, read the published marts instead of the landing table.
    """
    if models:
        alerts = read_published(spark, f"{models}/rebalancing_alerts")
        return queue_alerts(alerts, settings.as_of or get_build_time(spark, models))
    snapshots, settings = load_run_inputs(spark, data_dir, settings)
    alerts = generate_alerts(
        get_latest_zoned_rows(stage(snapshots, settings), settings)
    )
    return queue_alerts(alerts, settings.as_of)
