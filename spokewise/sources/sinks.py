"""Parquet sinks: table layouts, partition overwrites and all-or-nothing table replacement."""

import json
import time
from contextlib import nullcontext
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.errors import JOB_FAILURES
from spokewise.functions.clock import utc_date
from spokewise.schemas import INGEST_DATE_COL, POLL_TIME_COL, STATION_COL
from spokewise.sources.folders import Location
from spokewise.sources.scratch import create_scratch_dir
from spokewise.tuning import MAX_PARTITION_BYTES_KEY, limit_task_size, with_defaults

_SCHEMA_FILE = "_schema.json"
_COMMIT_MARKER = "_PUBLISHED"
_COLUMN_STATISTICS_KEY = "parquet.column.statistics.enabled"
_SIZE_STATISTICS_KEY = "parquet.size.statistics.enabled"

_MAX_OPEN_FILES = 16

WRITE_DEFAULTS = {
    # With one open file per partition, a task avoids sorting and spilling its entire input.
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    # High-cardinality station names overflow Parquet's dictionaries and compress poorly with Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Size in bytes of each table copy written by this process, keyed by commit ID. Only these copies
# are ever deleted, and only if their size is unchanged.
_own_copies: dict[str, int] = {}


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table's directories and files.

    Attributes:
        partition_by: Partition columns. The UTC ingest date is derived if it is missing.
        cluster_by: Sort order within each file, which lets readers skip row groups and pages.
        pieces: Number of hash buckets to rebalance each partition into, to avoid many small files.
            Spark coalesces small buckets and splits large ones. 0 writes without a shuffle.
        small_scans: Limit the input size per task, for rows sorted directly from a table scan.
        statistics_of: Restrict min/max statistics to these columns, as collecting them adds
            overhead for every value written. None records them for all columns.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    pieces: int = 0
    small_scans: bool = False
    statistics_of: tuple[str, ...] | None = None

    def arrange(self, rows: DataFrame) -> DataFrame:
        if INGEST_DATE_COL in self.partition_by and INGEST_DATE_COL not in rows.columns:
            rows = rows.withColumn(INGEST_DATE_COL, utc_date(POLL_TIME_COL))
        if self.pieces:
            rows = rows.withColumn(
                "_piece", F.pmod(F.hash(self.cluster_by[0]), F.lit(self.pieces))
            )
            rows = rows.hint("rebalance", *self.partition_by, "_piece").drop("_piece")
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        return rows

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = self.arrange(rows).write.partitionBy(*self.partition_by)
        if self.statistics_of is None:
            return writer
        stats_options = {
            f"{_COLUMN_STATISTICS_KEY}#{name}": True for name in self.statistics_of
        }
        return writer.options(
            **{
                _COLUMN_STATISTICS_KEY: False,
                _SIZE_STATISTICS_KEY: False,
                **stats_options,
            }
        )

    def write(
        self, rows: DataFrame, path: str, mode: str | None = None, **options: str
    ) -> None:
        """Write the rows as Parquet, applying `WRITE_DEFAULTS` for the duration of the write."""
        spark = rows.sparkSession
        task_size_limit = (
            limit_task_size(spark, MAX_PARTITION_BYTES_KEY)
            if self.small_scans
            else nullcontext()
        )
        with with_defaults(spark, WRITE_DEFAULTS), task_size_limit:
            self.writer(rows).options(**options).parquet(path, mode=mode)


UNPARTITIONED = Layout()
SNAPSHOT_LAYOUT = Layout((INGEST_DATE_COL,), (STATION_COL, POLL_TIME_COL), pieces=32)
# Stored snapshots are already roughly ordered by time, so copying them needs no shuffle.
COPY_LAYOUT = Layout((INGEST_DATE_COL,))


def choose_copy_layout(snapshots: DataFrame) -> Layout:
    """Return `COPY_LAYOUT`, enabling `small_scans` if any task would span too many dates.

    A task that reaches the open file limit sorts all its remaining rows, and a large task spills
    them to disk. This check reads only the poll time column.
    """
    task_dates = snapshots.select(
        F.spark_partition_id().alias("task"), utc_date(POLL_TIME_COL)
    ).distinct()
    tasks_at_limit = (
        task_dates.groupBy("task").count().filter(F.col("count") >= _MAX_OPEN_FILES)
    )
    return replace(COPY_LAYOUT, small_scans=not tasks_at_limit.isEmpty())


def overwrite_partitions(rows: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite only the partitions present in `rows`, leaving all others untouched."""
    layout.write(rows, path, "overwrite", partitionOverwriteMode="dynamic")


def write_committed(rows: DataFrame, directory: Location, layout: Layout) -> str:
    """Write rows and their schema to a new directory, then a commit marker. Return the commit ID."""
    commit_id = uuid4().hex
    layout.write(rows, directory.path)
    (directory / _SCHEMA_FILE).write_text(rows.schema.json())
    (directory / _COMMIT_MARKER).write_text(commit_id)
    return commit_id


def is_committed(directory: Location) -> bool:
    return (directory / _COMMIT_MARKER).exists()


def read_committed(directory: Location, schema: StructType | None = None) -> DataFrame:
    schema = schema or StructType.fromJson(
        json.loads((directory / _SCHEMA_FILE).read_text())
    )
    return (
        directory.spark.read.schema(schema)
        .parquet(directory.path)
        .select(*schema.names)
    )


def _get_swap_dir(table_dir: Location) -> Location:
    """Return the directory for a table's staged and superseded copies, hidden from its readers."""
    parent, _, name = table_dir.uri().rpartition("/")
    return Location(table_dir.spark, f"{parent}/_copies/{name}")


def publish(rows: DataFrame, path: str, layout: Layout = UNPARTITIONED) -> DataFrame:
    """Replace the entire table at `path` and return a DataFrame that reads the new contents.

    `path` is a plain Parquet directory that holds exactly the current rows. They are written to a
    staging directory first and swapped in when complete, so a failed write leaves the previous
    table intact, and `rows` may be computed from the table that they replace.

    The superseded copy is deleted if this process wrote it. A copy from an earlier run is kept in
    `_copies`, next to the table. Anything at `path` other than a published table is never replaced.
    """
    table_dir = Location(rows.sparkSession, path)
    if table_dir.exists() and not is_committed(table_dir):
        raise ValueError(
            f"{path} exists and is no published table; choose another target"
        )
    swap_dir = _get_swap_dir(table_dir)
    staging_dir = swap_dir / f"staged-{uuid4().hex}"
    try:
        commit_id = write_committed(rows, staging_dir, layout)
    except JOB_FAILURES:
        staging_dir.remove()
        raise
    _own_copies[commit_id] = staging_dir.file_size()

    if table_dir.exists():
        is_own_copy = (
            _own_copies.pop((table_dir / _COMMIT_MARKER).read_text(), None)
            == table_dir.file_size()
        )
        superseded_dir = swap_dir / f"superseded-{time.time_ns()}"
        table_dir.move_to(superseded_dir)
        staging_dir.move_to(table_dir)
        if is_own_copy:
            superseded_dir.remove()
    else:
        staging_dir.move_to(table_dir)
    return read_committed(table_dir, rows.schema)


def publish_job_table(
    target: str | None, name: str, rows: DataFrame, layout: Layout = UNPARTITIONED
) -> DataFrame:
    """Publish a job's table as `name` under `target`, falling back to a scratch directory."""
    return publish(
        rows, f"{target or create_scratch_dir(rows.sparkSession)}/{name}", layout
    )


def find_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the published table, or None. After an interrupted swap, return the previous copy."""
    table_dir = Location(spark, path)
    if is_committed(table_dir):
        return read_committed(table_dir)
    swap_dir = _get_swap_dir(table_dir)
    superseded_names = swap_dir.names("superseded-*")
    return (
        read_committed(swap_dir / superseded_names[-1])
        if superseded_names and swap_dir.names("staged-*")
        else None
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a table written by `publish`."""
    df = find_published(spark, path)
    if df is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return df
