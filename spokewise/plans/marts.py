"""Input marts for operations jobs, read from published tables or computed for the latest poll."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import EPOCH
from spokewise.models.alerts import get_latest_zoned_rows, generate_alerts
from spokewise.models.staging import stage
from spokewise.models.zone_health import score_zones
from spokewise.settings import Settings
from spokewise.sources.polls import collect_timestamps
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.sinks import read_published
from spokewise.sources.tables import load_run_inputs


def get_current_marts(
    spark: SparkSession, data_dir: str, settings: Settings, models_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the active alerts, and zone health rows covering at least the latest poll."""
    if models_dir:
        alerts = read_published(spark, f"{models_dir}/rebalancing_alerts")
        return alerts, read_published(spark, f"{models_dir}/zone_health")
    zoned = checkpoint_rows(
        get_latest_zoned_rows(
            stage(*load_run_inputs(spark, data_dir, settings)), settings
        )
    )
    return generate_alerts(zoned), score_zones(zoned)


def get_build_time(spark: SparkSession, models_dir: str) -> datetime:
    """Return the `as_of` timestamp of the build that published the marts."""
    (run_at,) = collect_timestamps(
        read_published(spark, f"{models_dir}/ingestion_audit"), F.max("run_at")
    )
    return run_at or EPOCH
