"""Tests for fault-tolerant table writes and cluster-safe scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokewise.errors import JOB_FAILURES
from spokewise.sources import live_tables, sinks
from spokewise.sources.folders import Location
from spokewise.sources.live_tables import LiveTableWriter, read_live_table
from spokewise.sources.scratch import (
    checkpoint_rows,
    create_scratch_dir,
    get_checkpoint_dir,
)
from spokewise.sources.sinks import SNAPSHOT_LAYOUT, publish, read_published
from tests.compare import get_data_file_mtimes, values
from tests.made_up import make_df


def test_publish_overwrites_table_unless_write_fails(spark, target):
    with pytest.raises(FileNotFoundError):
        read_published(spark, target)
    publish(publish(spark.range(3), target).filter("id > 0"), target)
    with pytest.raises(JOB_FAILURES):
        publish(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), target)
    assert values(read_published(spark, target), "id") == [(1,), (2,)]


def test_publish_keeps_single_copy_readable_as_plain_parquet(spark, tmp_path, target):
    for num_rows in range(1, 6):
        publish(spark.range(num_rows).coalesce(1), target)
        assert spark.read.parquet(target).count() == num_rows
    assert len(get_data_file_mtimes(tmp_path)) == 1


def test_publish_only_deletes_files_written_by_current_run(
    spark, tmp_path, target, monkeypatch
):
    publish(spark.range(1).coalesce(1), target)
    monkeypatch.setattr(sinks, "_own_copies", {})
    for num_rows in (2, 3):
        publish(spark.range(num_rows).coalesce(1), target)
    assert len(get_data_file_mtimes(tmp_path / "_copies")) == 1
    Path(target, "_notes.txt").write_text("left here by someone else")
    publish(spark.range(1), target)
    assert list(tmp_path.rglob("_notes.txt"))
    with pytest.raises(ValueError, match="no published table"):
        publish(spark.range(1), str(tmp_path))


def test_interrupted_swap_preserves_previous_table(spark, target, monkeypatch):
    publish(spark.range(1), target)
    original_move_to = Location.move_to

    def fail_on_move_to_target(source, destination):
        if destination.path == target:
            raise OSError("stopped")
        original_move_to(source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_on_move_to_target)
        publish(spark.range(2), target)
    assert read_published(spark, target).count() == 1
    assert publish(spark.range(3), target).count() == 3


def test_empty_partitioned_table_preserves_schema(spark, target):
    empty_df = make_df(spark, [])
    publish(empty_df, target, SNAPSHOT_LAYOUT)
    assert read_published(spark, target).dtypes == empty_df.dtypes


def test_live_table_writer_deletes_only_its_own_old_versions(
    spark, target, monkeypatch
):
    monkeypatch.setattr(live_tables, "KEPT_VERSIONS", 2)
    LiveTableWriter(target).publish(spark.range(1))
    writer = LiveTableWriter(target)
    for num_rows in range(2, 6):
        writer.publish(spark.range(num_rows))
    assert sorted(
        int(version_dir.name.split("-")[1]) for version_dir in Path(target).iterdir()
    ) == [1, 4, 5]
    assert read_live_table(spark, target).count() == 5


def test_scratch_dirs_and_checkpoints_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_dir(spark).startswith(shared_dir)
    assert checkpoint_rows(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
