"""The end-to-end cycle: load pending documents, rebuild the models, run checks, publish alerts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokewise.ingestion.load import LoadReport, load_waiting
from spokewise.models.alerts import SUMMARY_COLUMNS
from spokewise.plans.build import build_models
from spokewise.quality.column_checks import run_column_checks
from spokewise.quality.rule_checks import run_rule_checks
from spokewise.session import run_concurrently
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.journal import copy_history
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import publish
from spokewise.sources.tables import load_run_inputs


class CycleResult(NamedTuple):
    """The load report, models and data quality results of one cycle."""

    load: LoadReport
    models: dict[str, DataFrame]
    column_checks: DataFrame
    rule_checks: DataFrame


def run_cycle(
    spark: SparkSession,
    data_dir: str,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> CycleResult:
    """Run one cycle in `target`, seeding it with a copy of the stored history on first use.

    Models are written to `target/models` and check results to `target/checks`. Every step is
    idempotent, so an interrupted cycle can simply be rerun.
    """
    copy_history(spark, data_dir, target)
    load_report = load_waiting(spark, data_dir, target)
    snapshots, settings = load_run_inputs(spark, target, settings)
    models = build_models(snapshots, f"{target}/models", settings)
    alerts = models["rebalancing_alerts"]
    velocity = models["station_velocity"]
    column_checks, rule_checks = run_concurrently(
        spark,
        lambda: publish(
            run_column_checks(models, settings), f"{target}/checks/columns"
        ),
        lambda: publish(run_rule_checks(alerts, velocity), f"{target}/checks/rules"),
    )
    return CycleResult(load_report, models, column_checks, rule_checks)


def feeds_to_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Run the end-to-end cycle and return the resulting active alerts."""
    result = run_cycle(spark, data_dir, target or create_scratch_dir(spark), settings)
    return result.models["rebalancing_alerts"].select(*SUMMARY_COLUMNS)
