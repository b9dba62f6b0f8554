"""Test the model build, daily refresh and end-to-end cycle, including failures and reruns."""

import pyarrow.parquet as pq
import pytest

from spokewise import Settings
from spokewise.errors import BuildError
from spokewise.plans.build import MODELS, build_models, load_models
from spokewise.plans.cycle import run_cycle
from spokewise.plans.refresh import refresh_newest_day
from spokewise.schemas import POLL_TIME_COL, STATION_COL
from spokewise.sources.polls import get_latest_poll_time
from spokewise.sources.sinks import COPY_LAYOUT, read_published
from spokewise.sources.tables import SNAPSHOTS, read_snapshots, table_path
from tests.compare import (
    assert_same_rows,
    get_data_file_mtimes,
    run_reference_sql,
    values,
)
from tests.made_up import (
    MINUTES_PER_DAY,
    BASE_TIME,
    at,
    append_file,
    make_feed_document,
    make_df,
    information_entry,
    make_snapshot,
    make_status_entry,
    write_tables,
)


def test_failed_model_preserves_table_and_skips_only_downstream_models(
    spark, target, monkeypatch
):
    def get_latest_poll_by_model() -> dict:
        tables = load_models(spark, target)
        tables["ingestion_audit"] = tables["ingestion_audit"].withColumnRenamed(
            "run_at", POLL_TIME_COL
        )
        return {name: get_latest_poll_time(df) for name, df in tables.items()}

    build_models(make_df(spark, [make_snapshot("a", BASE_TIME, 0)]), target)
    new_df = make_df(spark, [make_snapshot("a", at(15), 0)])
    with monkeypatch.context() as patch:
        failing_model = MODELS["zoned_snapshots"]._replace(
            compute=lambda df, _: df.select("typo")
        )
        patch.setitem(MODELS, "zoned_snapshots", failing_model)
        with pytest.raises(BuildError) as exc_info:
            build_models(new_df, target)
    assert list(exc_info.value.failed) == ["zoned_snapshots"]
    assert exc_info.value.skipped == [
        "rebalancing_alerts",
        "zone_health",
        "latest_station_state",
    ]
    rebuilt_models = [
        name
        for name, poll_time in get_latest_poll_by_model().items()
        if poll_time == at(15)
    ]
    assert rebuilt_models == ["station_velocity", "ingestion_audit", "system_kpis"]

    build_models(new_df, target)
    assert set(get_latest_poll_by_model().values()) == {at(15)}


@pytest.mark.parametrize("looked_up", [0, 10])
def test_refresh_overwrites_only_latest_partition(
    spark, tmp_path, target, monkeypatch, looked_up
):
    monkeypatch.setattr("spokewise.plans.refresh.MOST_LOOKED_UP", looked_up)
    rows = [
        make_snapshot("long gone", at(-9 * MINUTES_PER_DAY), 3),
        make_snapshot("a", at(-MINUTES_PER_DAY), 5),
    ]
    data_dir = write_tables(
        tmp_path / "data", station_snapshots=[*rows, make_snapshot("a", BASE_TIME)]
    )
    refresh_newest_day(spark, data_dir, target=target)
    historical_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(target).items()
        if "01-31" not in path
    }

    append_file(
        data_dir,
        SNAPSHOTS,
        [make_snapshot("long gone", at(15), 4), make_snapshot("a", at(15), 7)],
    )
    for _ in range(2):
        result_df = refresh_newest_day(spark, data_dir, target=target)
        assert_same_rows(result_df, run_reference_sql("refresh_newest_day", data_dir))
    assert len(historical_mtimes) == 2
    assert historical_mtimes.items() <= get_data_file_mtimes(target).items()


def test_refresh_ignores_polls_after_as_of_time(spark, tmp_path, target):
    data_dir = write_tables(
        tmp_path, station_snapshots=[make_snapshot("a", at(m)) for m in (0, 15, 30)]
    )
    result_df = refresh_newest_day(spark, data_dir, Settings(as_of=at(15)), target)
    assert values(result_df, POLL_TIME_COL) == [(BASE_TIME,), (at(15),)]


def test_refresh_backfills_days_since_last_run(spark, tmp_path, target):
    data_dir = write_tables(tmp_path, station_snapshots=[make_snapshot("a", BASE_TIME)])
    refresh_newest_day(spark, data_dir, target=target)
    new_rows = [
        make_snapshot("a", at(minutes))
        for minutes in (15, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY)
    ]
    append_file(data_dir, SNAPSHOTS, new_rows)
    result_df = refresh_newest_day(spark, data_dir, target=target)
    assert_same_rows(result_df, run_reference_sql("refresh_newest_day", data_dir))


@pytest.mark.parametrize("by_day", [False, True])
def test_late_arriving_row_rewrites_own_partition_and_next_for_station(
    spark, tmp_path, target, by_day
):
    def append_snapshots(*rows: dict) -> None:
        writer = (
            COPY_LAYOUT.writer(make_df(spark, rows))
            if by_day
            else make_df(spark, rows).write
        )
        writer.parquet(table_path(str(tmp_path), SNAPSHOTS), mode="append")

    append_snapshots(
        *[make_snapshot("a", at(-age * MINUTES_PER_DAY)) for age in range(5)],
        make_snapshot("b", BASE_TIME),
    )
    refresh_newest_day(spark, str(tmp_path), target=target)
    mtimes_before = get_data_file_mtimes(target)
    append_snapshots(make_snapshot("b", at(-3 * MINUTES_PER_DAY), 3))
    result_df = refresh_newest_day(spark, str(tmp_path), target=target)
    assert_same_rows(result_df, run_reference_sql("refresh_newest_day", str(tmp_path)))
    rewritten_days = {
        path[17:22]
        for path, _ in get_data_file_mtimes(target).items() - mtimes_before.items()
    }
    assert rewritten_days == {"01-28", "01-31"}


def test_cycle_retry_after_build_failure_does_not_append_duplicates(
    spark, tmp_path, target, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        station_snapshots=[make_snapshot("a", BASE_TIME, 18, 2)],
        status_feed=[
            make_feed_document(
                1,
                at(10),
                [make_status_entry("a", 13, 7), make_status_entry("unlisted")],
            )
        ],
        information_feed=[make_feed_document(1, BASE_TIME, [information_entry("a")])],
    )
    input_mtimes = get_data_file_mtimes(data_dir)
    with monkeypatch.context() as patch, pytest.raises(BuildError):
        patch.setitem(
            MODELS,
            "staged_snapshots",
            MODELS["staged_snapshots"]._replace(compute=None),
        )
        run_cycle(spark, data_dir, target)

    cycle = run_cycle(spark, data_dir, target)
    assert cycle.load.documents == 0
    assert values(read_snapshots(spark, target), STATION_COL, POLL_TIME_COL) == [
        ("a", BASE_TIME),
        ("a", at(10)),
    ]
    assert values(cycle.models["rebalancing_alerts"], "alert_type") == [
        ("CRITICAL_DRAIN",)
    ]
    assert (
        values(read_published(spark, f"{target}/checks/columns"), "status")
        == [("pass",)] * 41
    )
    assert (
        values(read_published(spark, f"{target}/checks/rules"), "status")
        == [("pass",)] * 4
    )
    assert get_data_file_mtimes(data_dir) == input_mtimes
