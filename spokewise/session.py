"""SparkSession setup with the configuration that these jobs are tuned for."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static configuration that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    # A cycle uses several hundred generated classes, and a stream reuses its own in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets Spark drop checkpoints that are no longer in use, which matters for streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
SQL_DEFAULTS = {
    # Adaptive execution splits skewed joins and sizes the partitions before each write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, these timestamps have statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Snapshots and payloads compress about 20x, so even a small input justifies its own task, and
    # a small file must not be mistaken for a table that is small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
}


def get_spark_session(
    app_name: str = "spokewise", overrides: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, never results."""
    conf = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Make this package importable by workers in local mode. On a cluster, use `--py-files`."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        sc.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[1]))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
