"""Build all eight models from the landing table using a single `as_of` timestamp."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.errors import BuildError
from spokewise.functions.clock import utc_date
from spokewise.models.alerts import ALERT_LAYOUT, generate_alerts
from spokewise.models.audit import AUDIT_LAYOUT, audit_hours
from spokewise.models.kpis import poll_kpis
from spokewise.models.latest_state import add_status
from spokewise.models.staging import stage
from spokewise.models.velocity import VELOCITY_LAYOUT, add_velocity
from spokewise.models.zone_health import ZONE_HEALTH_LAYOUT, score_zones
from spokewise.models.zoning import ZONED_LAYOUT, add_zones
from spokewise.schemas import POLL_TIME_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import filter_latest_poll, resolve_as_of
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import UNPARTITIONED, Layout, publish, read_published
from spokewise.sources.tables import SNAPSHOTS, load_run_inputs


class Model(NamedTuple):
    """A model's inputs, its transformation of those inputs and settings, and its storage layout.

    A model without a layout is a view.
    """

    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]
    layout: Layout | None


# Listed in topological order: every model comes after its inputs.
MODELS = {
    "staged_snapshots": Model((SNAPSHOTS,), stage, None),
    "station_velocity": Model(
        ("staged_snapshots",),
        lambda staged, settings: add_velocity(staged, time_zone=settings.time_zone),
        VELOCITY_LAYOUT,
    ),
    "zoned_snapshots": Model(("station_velocity",), add_zones, ZONED_LAYOUT),
    "rebalancing_alerts": Model(
        ("zoned_snapshots",),
        lambda zoned, _: generate_alerts(filter_latest_poll(zoned)),
        ALERT_LAYOUT,
    ),
    "zone_health": Model(
        ("zoned_snapshots",), lambda zoned, _: score_zones(zoned), ZONE_HEALTH_LAYOUT
    ),
    "latest_station_state": Model(
        ("zoned_snapshots",),
        lambda zoned, settings: add_status(filter_latest_poll(zoned), settings),
        UNPARTITIONED,
    ),
    "ingestion_audit": Model((SNAPSHOTS,), audit_hours, AUDIT_LAYOUT),
    "system_kpis": Model(
        ("staged_snapshots", "ingestion_audit"), poll_kpis, UNPARTITIONED
    ),
}


def build_models(
    snapshots: DataFrame, target: str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Rebuild every model under `target` and return the published DataFrames by model name.

    Each model reads the published version of its inputs, and independent models run concurrently.
    If one fails, it and its downstream models keep their previous tables, the others are still
    built, and `BuildError` is raised at the end.
    """
    spark, settings = snapshots.sparkSession, resolve_as_of(settings, snapshots)
    futures: dict[str, Future] = {}

    def build_model(name: str, model: Model) -> DataFrame:
        inputs = [
            snapshots if dep == SNAPSHOTS else futures[dep].result()
            for dep in model.inputs
        ]
        df = model.compute(*inputs, settings)
        if model.layout is not None:
            return publish(df, f"{target}/{name}", model.layout)
        df.createOrReplaceTempView(name)
        return df

    with ThreadPoolExecutor(len(MODELS)) as executor:
        for name, model in MODELS.items():
            futures[name] = executor.submit(
                inheritable_thread_target(spark)(build_model), name, model
            )

    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        skipped = [name for name in errors if errors.keys() & set(MODELS[name].inputs)]
        failed = {name: error for name, error in errors.items() if name not in skipped}
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return {name: future.result() for name, future in futures.items()}


def load_models(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Load the last build's tables by name and register each as a temp view for SQL queries."""
    table_names = [name for name, model in MODELS.items() if model.layout is not None]
    tables = {name: read_published(spark, f"{target}/{name}") for name in table_names}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def describe_models(models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per model with its storage type, row count and distinct day count."""

    def describe_model(name: str, df: DataFrame) -> DataFrame:
        day = (
            utc_date(POLL_TIME_COL)
            if POLL_TIME_COL in df.columns
            else F.col("audit_date")
        )
        return df.agg(
            F.lit(name).alias("model"),
            F.lit("view" if MODELS[name].layout is None else "table").alias(
                "stored_as"
            ),
            F.count("*").alias("row_count"),
            F.count_distinct(day).alias("day_count"),
        )

    return reduce(
        DataFrame.unionByName, [describe_model(name, df) for name, df in models.items()]
    )


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild staging, both intermediate models and the five marts, and return a build summary."""
    snapshots, settings = load_run_inputs(spark, data_dir, settings)
    return describe_models(
        build_models(snapshots, target or create_scratch_dir(spark), settings)
    )
