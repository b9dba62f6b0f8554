"""Versioned tables that a streaming job rewrites in each micro-batch.

A retried batch must start from the previous state, and readers must be able to finish while the
stream keeps running. Unlike a published table, a version is therefore never moved once written.
"""

from collections import deque
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.folders import Location
from spokewise.sources.sinks import (
    UNPARTITIONED,
    Layout,
    is_committed,
    read_committed,
    write_committed,
)

# A long-running job retains this many of its own versions, so that slow readers can finish.
KEPT_VERSIONS = 10


def _list_versions(table_dir: Location) -> list[tuple[int, Location]]:
    """List the table's (version, directory) pairs, newest first, including uncommitted ones."""
    return [
        (int(name.split("-")[1]), table_dir / name)
        for name in reversed(table_dir.names("version-*"))
    ]


def find_live_table(
    spark: SparkSession, path: str, before: int | None = None
) -> DataFrame | None:
    """Return the latest committed version (below `before`, if given), or None if there is none."""
    for version, version_dir in _list_versions(Location(spark, path)):
        if (before is None or version < before) and is_committed(version_dir):
            return read_committed(version_dir)
    return None


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    df = find_live_table(spark, path)
    if df is None:
        raise FileNotFoundError(f"no stream has written a table at {path}")
    return df


class LiveTableWriter:
    """Writes table versions and expires its own older ones. Versions from earlier runs are kept."""

    def __init__(self, path: str, layout: Layout = UNPARTITIONED):
        self.path = path
        self._layout = layout
        self._written: deque[Location] = deque()

    def publish(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version (the next one by default) and return a DataFrame that reads it."""
        table_dir = Location(rows.sparkSession, self.path)
        if version is None:
            version = (
                max((number for number, _ in _list_versions(table_dir)), default=0) + 1
            )
        version_dir = table_dir / f"version-{version:010d}-{uuid4().hex[:8]}"
        write_committed(rows, version_dir, self._layout)
        self._written.append(version_dir)
        if len(self._written) > KEPT_VERSIONS:
            self._written.popleft().remove()
        return read_committed(version_dir, rows.schema)
