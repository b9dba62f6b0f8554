"""Declarative column-level data quality checks for each model."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import TIME_PERIODS
from spokewise.functions.flow import STATION_ROLES, VELOCITY_STATUSES
from spokewise.models.alerts import ALERT_LABELS, ALERT_TYPES, SEVERITIES
from spokewise.models.audit import AUDIT_STATUSES
from spokewise.models.latest_state import get_status_labels
from spokewise.models.zone_health import FLOW_DIRECTIONS
from spokewise.plans.build import build_models
from spokewise.quality import check_status
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.tables import load_run_inputs


@dataclass(frozen=True)
class ColumnCheck:
    """A check on one column, expressed as two aggregates over a model's rows.

    With `per_value`, they are computed over the column's distinct values and their `count` instead.
    """

    column: str
    kind: str
    rows_checked: Column
    failures: Column
    per_value: bool = False


def not_null(column: str, where: str = "true") -> ColumnCheck:
    """Build a check that counts nulls among the rows matching the SQL predicate `where`."""
    predicate = F.expr(where)
    return ColumnCheck(
        column,
        "not_null",
        F.count_if(predicate),
        F.count_if(predicate & F.isnull(column)),
    )


def unique(column: str) -> ColumnCheck:
    """Build a check that counts the non-null values occurring more than once."""
    duplicate_count = F.count_if(F.isnotnull(column) & (F.col("count") > 1))
    return ColumnCheck(
        column,
        "unique",
        F.coalesce(F.sum("count"), F.lit(0)),
        duplicate_count,
        per_value=True,
    )


def accepted_values(column: str, values: Iterable[str]) -> ColumnCheck:
    """Build a check that counts the distinct values not in `values`. Nulls pass."""
    unexpected_value = F.when(~F.col(column).isin(*values), F.col(column))
    return ColumnCheck(
        column, "accepted_values", F.count("*"), F.count_distinct(unexpected_value)
    )


def accepted_range(
    column: str, min_value: float = 0, max_value: float = 1
) -> ColumnCheck:
    """Build a check that counts the rows outside an inclusive range. Nulls pass."""
    out_of_range_count = F.count_if(~F.col(column).between(min_value, max_value))
    return ColumnCheck(column, "accepted_range", F.count("*"), out_of_range_count)


def get_column_checks(
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, list[ColumnCheck]]:
    """Return the column checks by model name."""
    return {
        "staged_snapshots": [
            not_null("station_id"),
            not_null("ingested_at_utc"),
            not_null("num_bikes_available"),
            accepted_values("time_period", TIME_PERIODS),
        ],
        "station_velocity": [
            not_null("station_id"),
            not_null("ingested_at_utc"),
            not_null("velocity_status"),
            accepted_values("velocity_status", VELOCITY_STATUSES),
        ],
        "zoned_snapshots": [
            not_null("neighborhood_cluster"),
            not_null("station_role"),
            accepted_values("station_role", STATION_ROLES),
        ],
        "rebalancing_alerts": [
            not_null("alert_type"),
            accepted_values("alert_type", ALERT_TYPES),
            not_null("alert_severity"),
            accepted_values("alert_severity", SEVERITIES),
            not_null("alert_label"),
            accepted_values("alert_label", ALERT_LABELS.values()),
            not_null("dispatch_priority_score"),
            accepted_range("dispatch_priority_score"),
        ],
        "zone_health": [
            not_null("neighborhood_cluster"),
            accepted_values("cluster_flow_direction", FLOW_DIRECTIONS),
            accepted_range("cluster_health_score"),
            not_null("system_availability_pct"),
            accepted_range("system_availability_pct"),
            not_null("is_latest_snapshot"),
        ],
        "ingestion_audit": [
            not_null("audit_date"),
            not_null("hour_is_healthy", where="audit_status != 'in_progress'"),
            not_null("audit_status"),
            accepted_values("audit_status", AUDIT_STATUSES),
        ],
        "system_kpis": [
            not_null("ingested_at_utc"),
            unique("ingested_at_utc"),
            not_null("system_availability_pct"),
            accepted_range("system_availability_pct"),
            not_null("empty_stations"),
            not_null("full_stations"),
            accepted_range("uptime_24h"),
            not_null("is_latest_snapshot"),
        ],
        "latest_station_state": [
            not_null("station_id"),
            unique("station_id"),
            not_null("station_status"),
            accepted_values("station_status", get_status_labels(settings)),
        ],
    }


def _evaluate_checks(df: DataFrame, checks: list[ColumnCheck]) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_kind"),
            check.rows_checked.alias("rows_checked"),
            check.failures.alias("failures"),
        )
        for check in checks
    ]
    return df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def check_table(df: DataFrame, checks: list[ColumnCheck]) -> DataFrame:
    """Return one result row per check. All checks except uniqueness share a single scan."""
    row_checks = [check for check in checks if not check.per_value]
    results = [_evaluate_checks(df, row_checks)] if row_checks else []
    results += [
        _evaluate_checks(df.groupBy(c.column).count(), [c])
        for c in checks
        if c.per_value
    ]
    return reduce(DataFrame.unionByName, results).withColumn("status", check_status())


def run_column_checks(
    models: dict[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the declared checks on the given models and return one result row per check."""
    checks = get_column_checks(settings)
    results = [
        check_table(df, checks[name]).select(F.lit(name).alias("model"), "*")
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, results)


def model_schema_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Build all models and run every declared column check on the published output."""
    snapshots, settings = load_run_inputs(spark, data_dir, settings)
    models = build_models(snapshots, target or create_scratch_dir(spark), settings)
    return run_column_checks(models, settings)
