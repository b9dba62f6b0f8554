"""The operations board: the control room's dashboard, built only from the five published marts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.dispatch.work_queue import queue_alerts
from spokewise.functions import ColumnOrName, as_column
from spokewise.functions.clock import MICROSECOND
from spokewise.models.audit import get_unhealthy_hours
from spokewise.plans.build import build_models
from spokewise.plans.marts import get_build_time
from spokewise.reports.dashboard import build_zone_tiles
from spokewise.schemas import STATION_COL, ZONE_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import filter_polled_between
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import read_published
from spokewise.sources.tables import load_run_inputs, read_snapshots

MARTS = (
    "rebalancing_alerts",
    "zone_health",
    "ingestion_audit",
    "latest_station_state",
    "system_kpis",
)
BOARD_KPIS = (
    "system_availability_pct",
    "empty_stations",
    "full_stations",
    "stations_to_rebalance",
    "uptime_24h",
)


def _panel_columns(
    panel_name: str, subject: ColumnOrName, status: ColumnOrName, metric_col: str
) -> list[Column]:
    return [
        F.lit(panel_name).alias("panel"),
        as_column(subject).alias("subject"),
        as_column(status).cast("string").alias("status"),
        F.col(metric_col).cast("double").alias("figure"),
    ]


def read_board(
    spark: SparkSession, models_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the work queue, zone status, unhealthy hours, station map and KPIs, a row per item."""
    alerts, zone_health, audit, stations, kpis = (
        read_published(spark, f"{models_dir}/{mart}") for mart in MARTS
    )
    queue = queue_alerts(alerts, settings.as_of or get_build_time(spark, models_dir))
    unhealthy_hours = get_unhealthy_hours(audit, settings)
    hour_label = F.format_string("%02d", "audit_hour")
    latest_kpis = kpis.filter("is_latest_snapshot").unpivot(
        [], list(BOARD_KPIS), "kpi", "value"
    )
    panels = [
        queue.select(_panel_columns("queue", STATION_COL, "alert_type", "queue_rank")),
        build_zone_tiles(zone_health, alerts).select(
            _panel_columns("zones", ZONE_COL, "light", "cluster_health_score")
        ),
        unhealthy_hours.select(
            _panel_columns("monitor", hour_label, "audit_status", "coverage_pct")
        ),
        stations.select(
            _panel_columns("map", STATION_COL, "station_status", "availability_pct")
        ),
        latest_kpis.select(_panel_columns("kpis", "kpi", F.lit(None), "value")),
    ]
    return reduce(DataFrame.unionByName, panels)


def operations_board(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Publish the marts without the latest poll, republish them with it, and read the board."""
    target = target or create_scratch_dir(spark)
    snapshots, run_settings = load_run_inputs(spark, data_dir, settings)
    prior_snapshots = filter_polled_between(
        read_snapshots(spark, data_dir), None, run_settings.as_of - MICROSECOND
    )
    build_models(prior_snapshots, target, settings)
    build_models(snapshots, target, run_settings)
    return read_board(spark, target, settings)
