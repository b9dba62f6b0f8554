"""Alerts: stations that need rebalancing, with severity and dispatch priority."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import typed_literal
from spokewise.functions.conditions import all_matches, first_match
from spokewise.functions.flow import DRAIN_THRESHOLDS, STEP_LOOKBACK
from spokewise.functions.rounding import round_half_up
from spokewise.models.staging import stage
from spokewise.models.velocity import compute_velocity_since
from spokewise.models.zoning import add_zones, zoned_history
from spokewise.schemas import (
    BIKES_COL,
    INGEST_DATE_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
    ZONE_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.polls import get_latest_poll_time, filter_polled_between
from spokewise.sources.sinks import SNAPSHOT_LAYOUT, Layout, publish_job_table
from spokewise.sources.tables import load_run_inputs

ALERT_LAYOUT = Layout((INGEST_DATE_COL,), (ZONE_COL, "alert_severity"))

ALERT_DESCRIPTIONS = {
    "BIKE_SHORTAGE": "Hardly any bikes are left to rent.",
    "DOCK_OVERFLOW": "Hardly any docks are free for returns.",
    "CRITICAL_DRAIN": "Bikes are leaving at one every two minutes or faster.",
    "IMMINENT_EMPTY": "At this pace the last bike goes within a quarter of an hour.",
}
ALERT_TYPES = tuple(ALERT_DESCRIPTIONS)
ALERT_LABELS = {name: name.replace("_", " ").capitalize() for name in ALERT_TYPES}
SEVERITIES = ("critical", "high", "medium")

# Alert trigger and escalation thresholds: share of capacity, bikes per minute and minutes to empty.
HIGH_SCARCITY_SHARE = 0.05
DRAIN_SEVERITY_THRESHOLDS = {
    "critical": -1.0,
    "high": -0.7,
    "medium": DRAIN_THRESHOLDS["critical_drain"],
}
MINUTES_TO_EMPTY_THRESHOLDS = {"critical": 5, "high": 10, "medium": 15}

# Station columns copied from the zoned row to each alert.
_STATION_COLUMNS = (
    "station_id",
    "short_name",
    "name",
    "lat",
    "lon",
    "neighborhood_cluster",
    "num_bikes_available",
    "num_docks_available",
    "total_operational_capacity",
    "availability_pct",
    "dock_pct",
    "depletion_velocity_per_min",
    "dock_fill_velocity_per_min",
    "est_minutes_to_empty",
    "velocity_status",
    "station_role",
    "time_period",
    "hour_of_day",
    "snapshot_date",
    "ingested_at_utc",
    "ingested_at_local",
)

# Subset of alert columns used by the alert history and the live feeds.
SUMMARY_COLUMNS = (
    "station_id",
    "ingested_at_utc",
    "neighborhood_cluster",
    "num_bikes_available",
    "num_docks_available",
    "depletion_velocity_per_min",
    "est_minutes_to_empty",
    "alert_type",
    "alert_severity",
    "dispatch_priority_score",
)


class _AlertRule(NamedTuple):
    applies: Column
    severity: Column
    priority: Column


def _build_scarcity_rule(
    flag_col: str, count_col: str, share_col: str, velocity_col: str
) -> _AlertRule:
    """Build a low-bike or low-dock rule. A zero count gets top priority; no drain halves urgency."""
    is_depleted = F.col(share_col) == 0
    is_nearly_depleted = F.col(share_col) < HIGH_SCARCITY_SHARE
    severity = first_match(
        [("critical", is_depleted), ("high", is_nearly_depleted)], otherwise="medium"
    )
    drain_rate = F.least(F.greatest(-F.col(velocity_col), F.lit(0.0)), F.lit(0.5))
    urgency = (1 - F.coalesce(share_col, F.lit(0.0))) * (drain_rate + 0.5)
    return _AlertRule(
        F.col(flag_col), severity, F.when(F.col(count_col) == 0, 1.0).otherwise(urgency)
    )


def _build_warning_rule(
    metric: Column, thresholds: dict[str, float], priority: Column
) -> _AlertRule:
    """Build a rule for draining stations, excluding empty ones, which the shortage alert covers."""
    severity = first_match(
        (name, metric <= threshold) for name, threshold in thresholds.items()
    )
    return _AlertRule(
        (metric <= thresholds["medium"]) & (F.col(BIKES_COL) > 0), severity, priority
    )


def _build_rules() -> dict[str, _AlertRule]:
    velocity = F.col(VELOCITY_COL)
    minutes_to_empty = F.col(MINUTES_TO_EMPTY_COL)
    empty_share = 1 - F.coalesce("availability_pct", F.lit(0.5))
    horizon = MINUTES_TO_EMPTY_THRESHOLDS["medium"]
    return {
        "BIKE_SHORTAGE": _build_scarcity_rule(
            LOW_BIKES_COL, BIKES_COL, "availability_pct", VELOCITY_COL
        ),
        "DOCK_OVERFLOW": _build_scarcity_rule(
            LOW_DOCKS_COL, DOCKS_COL, "dock_pct", "dock_fill_velocity_per_min"
        ),
        "CRITICAL_DRAIN": _build_warning_rule(
            velocity,
            DRAIN_SEVERITY_THRESHOLDS,
            F.least(-velocity, F.lit(1.0)) * empty_share,
        ),
        "IMMINENT_EMPTY": _build_warning_rule(
            minutes_to_empty,
            MINUTES_TO_EMPTY_THRESHOLDS,
            (horizon - minutes_to_empty) / horizon,
        ),
    }


def generate_alerts(zoned: DataFrame) -> DataFrame:
    """Generate one alert per zoned row and matching alert type, in a single pass."""
    triggered_alerts = all_matches(
        (
            F.struct(
                F.lit(alert_type).alias("alert_type"),
                rule.severity.alias("alert_severity"),
                rule.priority.alias("priority"),
            ),
            rule.applies,
        )
        for alert_type, rule in _build_rules().items()
    )

    def lookup_by_alert_type(mapping: dict[str, str]) -> Column:
        return typed_literal(mapping, "map<string, string>")[F.col("alert_type")]

    return zoned.select("*", F.inline(triggered_alerts)).select(
        F.xxhash64(STATION_COL, POLL_TIME_COL, "alert_type").alias("alert_id"),
        lookup_by_alert_type(ALERT_LABELS).alias("alert_label"),
        *_STATION_COLUMNS,
        "alert_type",
        lookup_by_alert_type(ALERT_DESCRIPTIONS).alias("alert_description"),
        "alert_severity",
        round_half_up("priority").alias("dispatch_priority_score"),
    )


def severity_level() -> Column:
    """Return the alert severity as an integer, where 0 is the most severe."""
    return (
        F.array_position(F.lit(list(SEVERITIES)), F.col("alert_severity")).cast("int")
        - 1
    )


def get_latest_zoned_rows(
    staged: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return zoned rows for the latest staged poll, reading only the velocity lookback window."""
    latest_poll_time = get_latest_poll_time(staged)
    last_half_hour = filter_polled_between(
        staged, latest_poll_time - STEP_LOOKBACK, latest_poll_time
    )
    return add_zones(compute_velocity_since(last_half_hour, latest_poll_time), settings)


def rebalancing_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the table of currently active alerts, with severity and dispatch priority."""
    alerts = generate_alerts(
        get_latest_zoned_rows(
            stage(*load_run_inputs(spark, data_dir, settings)), settings
        )
    )
    return publish_job_table(target, "rebalancing_alerts", alerts, ALERT_LAYOUT)


def alert_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Backfill the alerts that were active at each stored poll."""
    zoned = zoned_history(spark, data_dir, settings, last_used=LOW_DOCKS_COL)
    alerts = generate_alerts(zoned).select(*SUMMARY_COLUMNS)
    return publish_job_table(target, "alert_history", alerts, SNAPSHOT_LAYOUT)
