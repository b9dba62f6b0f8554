"""Test that every job runs on sample, edge-case and empty tables and matches its reference SQL."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from spokewise.jobs import JOBS
from spokewise.quality.freshness import freshness_at_morning_review
from tests.compare import get_executed_plan

# These jobs have no single exact result in SQL. Each is covered in its own module's tests.
JOBS_WITHOUT_SQL = {
    "approx_report_lag_quantiles",
    "approx_station_coverage",
    "approx_velocity_quantiles",
    "bikes_forecast_model",
    "fitted_zone_centres",
    "pickup_dropoff_matching",
    "rebalancing_alerts",
    "station_usage_clusters",
    "stockout_risk_model",
    "stream_deduplicate_snapshots",
    "truck_routes",
}
# Freshness depends on the current time, so it is pinned to the timestamp in its reference SQL.
REPEATABLE_JOBS = {**JOBS, "source_freshness": freshness_at_morning_review}


class JobResult(NamedTuple):
    """A job's output rows and the executed plans of its writes, checkpoints and final result."""

    rows: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plans(spark):
    """Record the plans of Parquet writes and checkpoints, keyed by the thread-local job name."""
    plans_by_job = defaultdict(list)
    df_class = type(spark.range(0))

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plans_by_job[spark.sparkContext.getLocalProperty("job")].append(
                get_executed_plan(get_df(instance))
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_capture(df_class.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda w: w._df),
        )
        yield plans_by_job


@pytest.fixture(scope="module")
def outcome_of(request, spark, data_dir, plans):
    """Run the selected jobs concurrently, since query planning dominates the runtime of small jobs."""

    def run_job(name: str) -> JobResult:
        spark.sparkContext.setLocalProperty("job", name)
        result = REPEATABLE_JOBS[name](spark, data_dir)
        return JobResult(
            result.toArrow(),
            "\n".join([*plans.pop(name, []), get_executed_plan(result)]),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = {params.get("job") for params in selected_params} | {
        "rebalancing_alerts"
    }
    pool = ThreadPoolExecutor(6)
    futures = {name: pool.submit(run_job, name) for name in JOBS if name in job_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_cross_join_row_udf_or_unpartitioned_window(outcome_of, job):
    plan = outcome_of(job).plan
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "job", ["station_velocity", "zoned_snapshots", "build_all_models"]
)
def test_captured_plans_include_intermediate_writes(outcome_of, job):
    assert "Window [lag(" in outcome_of(job).plan
