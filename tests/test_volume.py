"""Tests for shuffle volume, sorting and per-task load in full-history jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from spokewise.dispatch.visits import rebalancing_visits
from spokewise.models.audit import audit_hours
from spokewise.models.kpis import poll_kpis
from spokewise.models.staging import stage
from spokewise.models.velocity import add_velocity
from spokewise.models.zone_health import count_stations
from spokewise.plans.build import MODELS, build_all_models
from spokewise.plans.cycle import feeds_to_alerts
from spokewise.plans.refresh import write_velocity_history
from spokewise.quality.column_checks import model_schema_checks
from spokewise.quality.landing import stored_snapshot_validation
from spokewise.schemas import POLL_TIME_COL, STATION_COL, ZONE_COL
from spokewise.settings import Settings
from spokewise.sources.tables import read_snapshots
from spokewise.streaming.loading import stream_deduplicate_snapshots
from spokewise.streaming.monitoring import stream_hourly_audit
from tests.compare import assert_same_rows, get_data_file_mtimes, get_executed_plan
from tests.made_up import MINUTES_PER_DAY, at, make_snapshot, write_tables

STATIONS, POLLS = 200, 20
NUM_KEYS = STATIONS * POLLS
NUM_ROWS = NUM_KEYS + STATIONS


class Stage(NamedTuple):
    """Stage metrics: rows read per task, total rows shuffled and written, and peak task memory."""

    read: list[int]
    shuffled: int
    written: int
    memory: int


def aggregate_task_metrics(task_metrics: list[dict]) -> Stage:
    return Stage(
        [
            t["Input Metrics"]["Records Read"]
            + t["Shuffle Read Metrics"]["Total Records Read"]
            for t in task_metrics
        ],
        sum(
            t["Shuffle Write Metrics"]["Shuffle Records Written"] for t in task_metrics
        ),
        sum(t["Output Metrics"]["Records Written"] for t in task_metrics),
        max(t["Peak Execution Memory"] for t in task_metrics),
    )


@pytest.fixture
def stages_of(spark, tmp_path_factory):
    """Return a function that runs an action and reads stage metrics from a temporary event log."""
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def collect_stage_metrics(action: Callable[[], object]) -> list[Stage]:
        log_dir = tmp_path_factory.mktemp("events")
        metrics_by_stage = defaultdict(list)
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
            if "Task Metrics" in event:
                metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])
        return [
            aggregate_task_metrics(metrics_by_stage[stage_id])
            for stage_id in sorted(metrics_by_stage)
        ]

    return collect_stage_metrics


@pytest.fixture
def choose(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Write one morning of snapshots, with the first poll duplicated."""
    polls = [0, *range(POLLS)]
    rows = [
        make_snapshot(str(s), at(15 * p), (s + p) % 20)
        for p in polls
        for s in range(STATIONS)
    ]
    return write_tables(tmp_path_factory.mktemp("history"), station_snapshots=rows)


def get_full_shuffle_stages(stages: list[Stage]) -> list[Stage]:
    return [s for s in stages if s.shuffled >= NUM_KEYS]


def assert_copied_without_sorting(stages: list[Stage]) -> None:
    assert next(s for s in stages if s.written == NUM_ROWS).memory == 0


def test_cycle_copies_history_without_sorting(spark, stages_of, history):
    assert_copied_without_sorting(stages_of(lambda: feeds_to_alerts(spark, history)))


def test_validation_writes_valid_rows_without_sorting(spark, stages_of, history):
    assert_copied_without_sorting(
        stages_of(lambda: stored_snapshot_validation(spark, history))
    )


def test_deduplication_writes_each_station_to_one_file_without_pre_shuffle_sort(
    spark, stages_of, many_partitions, history, target
):
    stages = stages_of(lambda: stream_deduplicate_snapshots(spark, history, target))
    assert [s.memory for s in get_full_shuffle_stages(stages)] == [0]
    file_tables = [
        pq.ParquetFile(Path(target, name)).read()
        for name in get_data_file_mtimes(target)
    ]
    assert len(file_tables) > 1 and sum(map(len, file_tables)) == NUM_KEYS
    assert sum(len(table[STATION_COL].unique()) for table in file_tables) == STATIONS
    sort_keys = [(STATION_COL, "ascending"), (POLL_TIME_COL, "ascending")]
    assert all(table == table.sort_by(sort_keys) for table in file_tables)


def test_hot_key_is_deduplicated_before_shuffle(
    spark, stages_of, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("spokewise.operators.previous_row.HOT_KEY_ROWS", 100)
    for num_polls in (1, 2):
        rows = [
            make_snapshot(s, at(p)) for p in range(num_polls) for s in "a" * 1000 + "bb"
        ]
        data_dir = write_tables(tmp_path, station_snapshots=rows)
        stages = stages_of(
            lambda: stream_deduplicate_snapshots(spark, data_dir, target)
        )
        assert sum(s.shuffled for s in stages) < 100
        assert read_snapshots(spark, target).count() == 2 * num_polls


def test_kpi_aggregates_are_not_shuffled_by_station(spark, history):
    snapshots_df = read_snapshots(spark, history)
    plan = get_executed_plan(poll_kpis(stage(snapshots_df), audit_hours(snapshots_df)))
    station_aggregates = re.findall(
        r"keys=\[[^]]*station_id[^]]*\], functions=\[(.*?)\]", plan
    )
    assert set(station_aggregates) == {""}


def test_visits_scan_history_once_and_distribute_windows_across_tasks(
    spark, stages_of, history
):
    stages = stages_of(lambda: rebalancing_visits(spark, history).toArrow())
    assert [sum(s.read) for s in stages].count(NUM_ROWS) == 1
    assert all(max(s.read) < sum(s.read) / 4 for s in stages[-2:])


@pytest.fixture
def full_scan_tasks(choose):
    """Pack files into scan tasks as Spark does when a table has far more files than there are cores."""
    choose("spark.sql.files.minPartitionNum", "1")
    choose("spark.sql.files.openCostInBytes", "4m")


def test_all_materialized_models_use_zstd_compression(spark, history, target):
    build_all_models(spark, history, target=target)
    file_metadata = [
        pq.read_metadata(Path(target, name)) for name in get_data_file_mtimes(target)
    ]
    assert {
        f.row_group(0).column(0).compression for f in file_metadata if f.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize("fewest_rows, shuffles", [(100, 1), (NUM_ROWS, 2)])
def test_velocity_history_is_reshuffled_only_to_avoid_small_files(
    spark, stages_of, history, target, monkeypatch, fewest_rows, shuffles
):
    monkeypatch.setattr("spokewise.plans.refresh.FEWEST_FILE_ROWS", fewest_rows)
    stages = stages_of(
        lambda: write_velocity_history(read_snapshots(spark, history), target)
    )
    assert len(get_full_shuffle_stages(stages)) == shuffles
    assert spark.read.parquet(target).count() == NUM_ROWS


def test_stored_audit_counts_are_reaggregated_across_tasks(
    spark, stages_of, many_partitions, full_scan_tasks, history, target
):
    stages = stages_of(lambda: stream_hourly_audit(spark, history, target))
    num_stored_rows = spark.read.parquet(f"{target}/tallies").count()
    assert (
        max(max(s.read) for s in stages if sum(s.read) == num_stored_rows)
        < num_stored_rows / 2
    )


LONG_DAYS, DELIVERIES = 20, 4


@pytest.fixture(scope="module")
def long_history(tmp_path_factory) -> str:
    """Write several landing files, each spanning more days than a task's open file limit."""
    data_dir = tmp_path_factory.mktemp("long_history")
    for station in map(str, range(DELIVERIES)):
        rows = [
            make_snapshot(station, at(-day * MINUTES_PER_DAY))
            for day in range(LONG_DAYS)
        ]
        write_tables(data_dir, station_snapshots=rows)
    return str(data_dir)


def assert_copied_in_small_tasks(stages: list[Stage]) -> None:
    (copy_stage,) = [s for s in stages if s.written == LONG_DAYS * DELIVERIES]
    assert max(copy_stage.read) <= copy_stage.written / 2


def test_validation_distributes_long_history_sort_across_tasks(
    spark, stages_of, full_scan_tasks, long_history
):
    assert_copied_in_small_tasks(
        stages_of(lambda: stored_snapshot_validation(spark, long_history))
    )


def test_kpis_find_latest_poll_without_extra_scan(spark, stages_of, history):
    snapshots_df = read_snapshots(spark, history)
    staged_df = stage(snapshots_df)
    audit_df = audit_hours(snapshots_df)
    stages = stages_of(lambda: poll_kpis(staged_df, audit_df).toArrow())
    assert [sum(s.read) for s in stages].count(NUM_ROWS) == 2


def test_large_models_write_statistics_only_for_data_skipping_columns(
    spark, history, target
):
    model_schema_checks(spark, history, target=target)
    for model in ("station_velocity", "zoned_snapshots"):
        model_dir = Path(target, model)
        row_group = (
            pq.read_metadata(model_dir / min(get_data_file_mtimes(model_dir)))
            .row_group(0)
            .to_dict()
        )
        columns_with_stats = {
            c["path_in_schema"] for c in row_group["columns"] if c["is_stats_set"]
        }
        assert columns_with_stats == {
            STATION_COL,
            POLL_TIME_COL,
            "ingested_at_local",
            "time_period",
        }


def test_build_does_not_shuffle_calendar_columns(spark, history):
    settings = Settings(time_zone="Asia/Kathmandu")
    staged_df = stage(read_snapshots(spark, history), settings)
    velocity_df = MODELS["station_velocity"].compute(staged_df, settings)
    _, pre_shuffle_plan = get_executed_plan(velocity_df).split(
        "Exchange hashpartitioning"
    )
    assert "ingested_at_local" not in pre_shuffle_plan
    assert not velocity_df.isEmpty()
    assert_same_rows(velocity_df, add_velocity(staged_df))


def test_count_stations_distributes_file_scan_across_tasks(
    spark, stages_of, full_scan_tasks, long_history
):
    zoned_df = read_snapshots(spark, long_history).selectExpr(
        "*", f"'Centro' AS {ZONE_COL}"
    )
    scan_stage = stages_of(lambda: count_stations(zoned_df))[0]
    assert max(scan_stage.read) <= sum(scan_stage.read) / 2
