"""Readers for the input tables in a data directory, each with an explicit schema."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schemas import (
    ARRIVAL_DATE_COL,
    INGEST_DATE_COL,
    DOCUMENT_TYPES,
    SERVICE_AREA_TYPES,
    SNAPSHOT_TYPES,
    TRIP_TYPES,
    TRUCK_TYPES,
    to_ddl,
)
from spokewise.settings import Settings
from spokewise.sources.folders import Location
from spokewise.sources.polls import get_latest_poll_time, filter_polled_between

SNAPSHOTS = "station_snapshots"
STATUS_FEED = "status_feed"
INFORMATION_FEED = "information_feed"
MANIFESTS = "feed_manifests"
FEEDS = (STATUS_FEED, INFORMATION_FEED, MANIFESTS)
SERVICE_AREAS = "service_areas"
TRIPS = "trips"
TRUCKS = "trucks"

TABLE_TYPES = {
    SNAPSHOTS: SNAPSHOT_TYPES,
    **dict.fromkeys(FEEDS, DOCUMENT_TYPES),
    SERVICE_AREAS: SERVICE_AREA_TYPES,
    TRIPS: TRIP_TYPES,
    TRUCKS: TRUCK_TYPES,
}

# Cap the input per micro-batch so that stopping partway through a backlog loses little progress.
BATCH_BYTES = 100 * 2**30


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path: a single Parquet file or an optionally partitioned directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. Any date partition column comes after the declared columns."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table])).parquet(
        table_path(data_dir, table)
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores if the scan produced too few partitions."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() < parallelism:
        return documents.repartition(parallelism, "doc_id")
    return documents


def read_documents(
    spark: SparkSession, data_dir: str, table: str, min_arrival_date: date | None = None
) -> DataFrame:
    """Read raw documents, repartitioning small inputs because parsing is expensive per byte.

    If the table is partitioned by arrival date, partitions before `min_arrival_date` are pruned.
    """
    documents = read_table(spark, data_dir, table)
    if min_arrival_date and ARRIVAL_DATE_COL in documents.columns:
        documents = documents.filter(F.col(ARRIVAL_DATE_COL) >= min_arrival_date)
    return repartition_small_input(documents.select(*DOCUMENT_TYPES))


def _create_empty_df(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    null_exprs = [
        f"cast(null AS {data_type}) AS {name}" for name, data_type in types.items()
    ]
    return spark.range(0).filter(F.lit(False)).selectExpr(*null_exprs)


def read_if_present(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if Location(spark, path).exists():
        return spark.read.schema(to_ddl(types)).parquet(path)
    return _create_empty_df(spark, types)


def list_partition_dates(
    spark: SparkSession, path: str, column: str = INGEST_DATE_COL
) -> list[date]:
    """Return a table's partition dates, oldest first; empty if it is not partitioned by date."""
    partition_dirs = Location(spark, path).names(f"{column}=*")
    return [
        date.fromisoformat(name.removeprefix(f"{column}=")) for name in partition_dirs
    ]


def read_partitions(
    spark: SparkSession, path: str, types: dict[str, str], partition_paths: list[str]
) -> DataFrame:
    """Read the given partition directories. Unlike a filter, this avoids listing the others."""
    if not partition_paths:
        return _create_empty_df(spark, types)
    return (
        spark.read.schema(to_ddl(types))
        .option("basePath", path)
        .parquet(*partition_paths)
    )


def read_days(
    spark: SparkSession, path: str, types: dict[str, str], days: Iterable[date]
) -> DataFrame:
    """Read the given date partitions, skipping any that do not exist."""
    partition_paths = [
        f"{path}/{INGEST_DATE_COL}={day}"
        for day in sorted(set(days) & set(list_partition_dates(spark, path)))
    ]
    return read_partitions(
        spark, path, {**types, INGEST_DATE_COL: "date"}, partition_paths
    )


def read_days_from(
    spark: SparkSession, path: str, types: dict[str, str], start_date: date
) -> DataFrame:
    return read_days(
        spark,
        path,
        types,
        [day for day in list_partition_dates(spark, path) if day >= start_date],
    )


def read_latest_day(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read the latest non-empty date partition, or the whole table if there is none."""
    for day in reversed(list_partition_dates(spark, path)):
        df = read_days(spark, path, types, [day])
        if not df.isEmpty():
            return df
    return spark.read.schema(to_ddl(types)).parquet(path)


def read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest_day(spark, table_path(data_dir, SNAPSHOTS), SNAPSHOT_TYPES)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, table)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"there is no table at {path}")
    if not Location(spark, path).is_folder():
        # The file source accepts only directories and globs, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table]))
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BATCH_BYTES
    ).parquet(path)


def get_run_time(spark: SparkSession, data_dir: str, settings: Settings) -> datetime:
    """Return the run's as-of time: `settings.as_of` if set, otherwise the latest poll time."""
    return settings.as_of or get_latest_poll_time(
        read_latest_snapshots(spark, data_dir)
    )


def load_run_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, Settings]:
    """Return the landing table and the settings with `as_of` resolved.

    If the table is partitioned by date, partitions before the lookback window are skipped, so the
    cost of a scheduled run does not grow with the table's history.
    """
    settings = replace(settings, as_of=get_run_time(spark, data_dir, settings))
    path = table_path(data_dir, SNAPSHOTS)
    start = settings.lookback_start
    if start is not None and list_partition_dates(spark, path):
        return read_days_from(spark, path, SNAPSHOT_TYPES, start.date()), settings
    return read_snapshots(spark, data_dir), settings


def read_lookback_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the snapshots in the lookback window, up to the as-of time."""
    if settings.lookback_days is None:
        return filter_polled_between(
            read_snapshots(spark, data_dir), None, settings.as_of
        )
    snapshots, settings = load_run_inputs(spark, data_dir, settings)
    return filter_polled_between(snapshots, settings.lookback_start, settings.as_of)


def read_trips(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the trips that started in the lookback window, up to the as-of time."""
    trips = read_table(spark, data_dir, TRIPS)
    started_at = F.col("started_at_utc")
    if settings.lookback_days is not None:
        settings = replace(settings, as_of=get_run_time(spark, data_dir, settings))
        trips = trips.filter(started_at >= F.lit(settings.lookback_start))
    return (
        trips.filter(started_at <= F.lit(settings.as_of)) if settings.as_of else trips
    )
