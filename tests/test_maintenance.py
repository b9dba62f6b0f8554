"""Test the changes made and data preserved by replay, compaction, retention and schema evolution."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from spokewise.maintenance.evolution import append_days
from spokewise.maintenance.replay import merge_snapshots
from spokewise.models.staging import staged_snapshots
from spokewise.schemas import BIKES_COL, INGEST_DATE_COL, SNAPSHOT_COLUMNS, STATION_COL
from spokewise.sources.folders import Location
from spokewise.sources.sinks import COPY_LAYOUT
from spokewise.sources.tables import SNAPSHOTS, table_path
from tests.compare import get_data_file_mtimes, values
from tests.made_up import MINUTES_PER_DAY, BASE_TIME, at, make_df, make_snapshot


@pytest.fixture
def repairs(spark, target):
    """Write two days of history to the target and return a DataFrame of rows to upsert."""
    history = [
        make_snapshot("a", at(-MINUTES_PER_DAY), 1),
        *[make_snapshot(s, BASE_TIME, 2) for s in "aabb"],
    ]
    COPY_LAYOUT.writer(make_df(spark, history)).parquet(table_path(target, SNAPSHOTS))
    newer_feed_row = make_snapshot("a", BASE_TIME, 7, feed_last_updated_utc=at(1))
    return make_df(
        spark,
        [
            make_snapshot("a", BASE_TIME, 6),
            newer_feed_row,
            make_snapshot("c", at(MINUTES_PER_DAY), 8),
        ],
    )


def test_merge_upserts_by_key_and_preserves_unaffected_partitions(repairs, target):
    previous_day_path = f"{table_path(target, SNAPSHOTS)}/ingest_date=2023-01-30"
    mtimes_before = get_data_file_mtimes(previous_day_path)
    assert values(
        merge_snapshots(repairs, target), STATION_COL, BIKES_COL, "merge_action"
    ) == [
        ("a", 1, "kept"),
        ("a", 7, "updated"),
        ("b", 2, "kept"),
        ("b", 2, "kept"),
        ("c", 8, "inserted"),
    ]
    assert mtimes_before and get_data_file_mtimes(previous_day_path) == mtimes_before
    stored_df = repairs.sparkSession.read.parquet(
        table_path(target, SNAPSHOTS), mergeSchema=True
    )
    assert stored_df.columns == [*SNAPSHOT_COLUMNS, INGEST_DATE_COL]


def fail_after_moves(patch, max_moves: int) -> None:
    original_move = Location.move_to
    remaining_moves = iter(range(max_moves))

    def move_or_fail(source, destination):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(source, destination)

    patch.setattr(Location, "move_to", move_or_fail)


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_interrupted_merge_recovers_on_retry(
    repairs, target, monkeypatch, moves_before_stop
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_after_moves(patch, moves_before_stop)
        merge_snapshots(repairs, target)
    merged_rows = values(merge_snapshots(repairs, target), STATION_COL, BIKES_COL)
    assert merged_rows == [("a", 1), ("a", 7), ("b", 2), ("b", 2), ("c", 8)]


@pytest.fixture
def aged_table(spark, target) -> str:
    """Write a landing table with rows aged 0 (duplicated), 90 and 91 days and return its path."""
    df = make_df(
        spark,
        [make_snapshot(str(age), at(-age * MINUTES_PER_DAY)) for age in (0, 0, 90, 91)],
    )
    COPY_LAYOUT.writer(df).parquet(table_path(target, SNAPSHOTS))
    return table_path(target, SNAPSHOTS)


def test_append_allows_only_additive_schema_changes(spark, target):
    old_df = make_df(spark, [make_snapshot("old", at(-MINUTES_PER_DAY))])
    new_df = make_df(spark, [make_snapshot("new", BASE_TIME)]).withColumn(
        "e_bikes", F.lit(3)
    )
    append_days(old_df, target, COPY_LAYOUT)
    mtimes_before = get_data_file_mtimes(target)
    for _ in range(2):
        result_df = append_days(new_df, target, COPY_LAYOUT)
        assert values(result_df, STATION_COL, "e_bikes") == [("new", 3), ("old", None)]
    assert mtimes_before.items() < get_data_file_mtimes(target).items()
    assert INGEST_DATE_COL not in result_df.columns

    for incompatible_df in (old_df, new_df.withColumn(BIKES_COL, F.lit("many"))):
        with pytest.raises(ValueError, match="only be added"):
            append_days(incompatible_df, target, COPY_LAYOUT)
