"""Tests that streaming jobs converge to the batch result despite late data and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from spokewise.jobs import JOBS_BY_AREA
from spokewise.schemas import POLL_TIME_COL, STATION_COL
from spokewise.sources.tables import (
    INFORMATION_FEED,
    SNAPSHOTS,
    STATUS_FEED,
    read_snapshots,
    stream_table,
)
from spokewise.streaming.alerts import stream_active_alerts, stream_shortage_incidents
from spokewise.streaming.loading import start_loading, stream_deduplicate_snapshots
from spokewise.streaming.monitoring import stream_freshness_alarms
from spokewise.streaming.tiles import stream_station_state
from spokewise.streaming.velocity import read_velocity, start_velocity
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
    information_entry,
    generate_edge_case_tables,
    make_snapshot,
    make_status_entry,
    write_tables,
)

STREAMING_JOBS = {job.__name__: job for job in JOBS_BY_AREA["Streaming"]}
NUM_MICRO_BATCHES = 4
# Minutes from `BASE_TIME` to midnight UTC, the boundary between two daily partitions.
MIDNIGHT = 600


def split_into_micro_batches(rows: list[dict], time_column: str) -> list[list[dict]]:
    """Split rows into time-ordered batches, randomly assigning about 20% to the same or a later one."""
    rng = random.Random(1)
    batches = [[] for _ in range(NUM_MICRO_BATCHES)]
    for row_idx, row in enumerate(sorted(rows, key=lambda row: row[time_column])):
        batch_idx = row_idx * NUM_MICRO_BATCHES // len(rows)
        batches[
            (
                rng.randrange(batch_idx, NUM_MICRO_BATCHES)
                if rng.random() < 0.2
                else batch_idx
            )
        ].append(row)
    return batches


def assert_one_input_row_per_key(output_df, input_df) -> None:
    assert_same_rows(
        output_df.select(STATION_COL, POLL_TIME_COL),
        input_df.select(STATION_COL, POLL_TIME_COL).distinct(),
    )
    assert output_df.exceptAll(input_df).isEmpty()


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each job in micro-batches, failing once between the second batch's write and commit."""
    tables = generate_edge_case_tables()
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_query_ids = set()

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if batch_id == 1 and query_id not in failed_query_ids:
                failed_query_ids.add(query_id)
                raise RuntimeError("made-up power cut")

        return original_foreach_batch(writer, process_and_fail_once)

    def run_job(name: str, data_dir) -> tuple:
        is_load_job = name == "stream_load_snapshots"
        table, time_column = (
            (STATUS_FEED, "fetched_at_utc")
            if is_load_job
            else (SNAPSHOTS, POLL_TIME_COL)
        )
        append_file(data_dir, INFORMATION_FEED, tables[INFORMATION_FEED])
        num_failures = 0
        for rows in split_into_micro_batches(tables[table], time_column):
            append_file(data_dir, table, rows)
            try:
                result = STREAMING_JOBS[name](
                    spark, str(data_dir), target=str(data_dir / "target")
                )
            except StreamingQueryException as exc:
                assert "made-up power cut" in str(exc)
                num_failures += 1
        assert num_failures == 1
        return result

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


def test_deduplication_emits_each_key_once_across_restarts(
    spark, interrupted_runs, odd_dir
):
    deduplicated_df = interrupted_runs["stream_deduplicate_snapshots"].result()
    assert_one_input_row_per_key(deduplicated_df, read_snapshots(spark, odd_dir))


def test_deduplicates_sample_data(spark, sample_dir):
    deduplicated_df = stream_deduplicate_snapshots(spark, sample_dir)
    assert_one_input_row_per_key(deduplicated_df, read_snapshots(spark, sample_dir))


@pytest.fixture
def after_delivery(spark, tmp_path, target):
    """Return a function that appends snapshots, runs a job and returns its output table."""

    def append_and_run(job, *rows: dict):
        append_file(tmp_path, SNAPSHOTS, list(rows))
        return job(spark, str(tmp_path), target=target)

    return append_and_run


def test_active_alerts_use_earlier_batches_and_do_not_reactivate(after_delivery):
    def get_alerts_after(*rows: dict) -> list:
        return values(
            after_delivery(stream_active_alerts, *rows), STATION_COL, "alert_type"
        )

    assert get_alerts_after(
        make_snapshot("a", BASE_TIME, 0), make_snapshot("b", BASE_TIME, 30)
    ) == [("a", "BIKE_SHORTAGE")]
    assert get_alerts_after(make_snapshot("b", at(10), 25)) == [("b", "CRITICAL_DRAIN")]
    assert get_alerts_after(make_snapshot("a", at(5), 0)) == [("b", "CRITICAL_DRAIN")]
    assert get_alerts_after(make_snapshot("b", at(3 * 24 * 60), is_renting=False)) == []


def test_late_event_merges_incidents_across_midnight(after_delivery):
    def get_incidents_after(*minutes: int) -> list:
        rows = [make_snapshot("a", at(MIDNIGHT + offset), 0) for offset in minutes]
        incidents_df = after_delivery(stream_shortage_incidents, *rows)
        return values(incidents_df, "started_at_utc", "polls")

    assert get_incidents_after(-40, -20, 10) == [
        (at(MIDNIGHT - 40), 2),
        (at(MIDNIGHT + 10), 1),
    ]
    assert get_incidents_after(-5, 35) == [(at(MIDNIGHT - 40), 5)]
    assert get_incidents_after(35, 60) == [(at(MIDNIGHT - 40), 6)]


def test_very_late_event_rewrites_only_affected_partition(after_delivery, target):
    history = [
        make_snapshot(s, at(-days_ago * MINUTES_PER_DAY), 0)
        for s in "ab"
        for days_ago in range(6)
    ]
    after_delivery(stream_shortage_incidents, *history)
    files_before = get_data_file_mtimes(f"{target}/incidents")
    incidents_df = after_delivery(
        stream_shortage_incidents, make_snapshot("a", at(9 - 4 * MINUTES_PER_DAY), 0)
    )
    assert values(incidents_df, "polls") == [(1,)] * 11 + [(2,)]
    assert {
        name[17:22]
        for name in get_data_file_mtimes(f"{target}/incidents").keys() - files_before
    } == {"01-27"}


def test_old_partitions_are_compacted_and_still_accept_late_rows(
    spark, tmp_path, target
):
    data_dir = write_tables(tmp_path / "data")
    query = start_velocity(
        stream_table(spark, data_dir, SNAPSHOTS), target, "100 milliseconds"
    )
    four_days_later = 4 * MINUTES_PER_DAY
    try:
        for bikes, minutes in enumerate(
            [0, 30, four_days_later, 15, four_days_later + 15]
        ):
            append_file(data_dir, SNAPSHOTS, [make_snapshot("a", at(minutes), bikes)])
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_reference_sql("stream_station_velocity", data_dir)
    assert_same_rows(read_velocity(spark, target), expected)
    (compacted_dir,) = Path(target).glob("changes/ingest_date=2023-01-31/batch_id=*")
    assert spark.read.parquet(str(compacted_dir)).count() == 3


def test_late_polls_split_then_clear_freshness_alarm(after_delivery):
    def get_alarms_after(*minutes: int) -> list:
        alarms_df = after_delivery(
            stream_freshness_alarms, *[make_snapshot("a", at(m)) for m in minutes]
        )
        return values(alarms_df, "silent_seconds", "level")

    assert get_alarms_after(0, 90) == [(5400, "error")]
    assert get_alarms_after(30) == [(3600, "warn")]
    assert get_alarms_after(60) == []


def test_running_load_picks_up_new_station_information(spark, tmp_path, target):
    data_dir = write_tables(tmp_path / "data")
    query = start_loading(
        stream_table(spark, data_dir, STATUS_FEED),
        lambda session: session.read.parquet(f"{data_dir}/information_feed.parquet"),
        target,
        every="100 milliseconds",
    )
    try:
        for doc_id, name in enumerate(["Old name", "New name"]):
            entries = [information_entry("a", name=name)]
            append_file(
                data_dir,
                INFORMATION_FEED,
                [make_feed_document(doc_id, at(doc_id), entries)],
            )
            append_file(
                data_dir,
                STATUS_FEED,
                [make_feed_document(doc_id, at(doc_id), [make_status_entry("a")])],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    loaded_rows = values(read_snapshots(spark, target), POLL_TIME_COL, "name")
    assert loaded_rows == [(BASE_TIME, "Old name"), (at(1), "New name")]
