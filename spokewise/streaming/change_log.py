"""A date-partitioned change log that stores only the rows each micro-batch changes.

Uncompacted partitions are merged on read by taking each row's latest version. Older partitions are
compacted into a single directory with one version per row and are read directly.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schemas import INGEST_DATE_COL, POLL_TIME_COL, STATION_COL
from spokewise.sources.folders import Location
from spokewise.sources.tables import read_partitions, list_partition_dates
from spokewise.streaming.batches import BATCH_ID_COL, BATCH_PARTITIONS, append_batch

_KEY_TYPES = {STATION_COL: "string", POLL_TIME_COL: "timestamp"}
_COMPACTION_MARKER = "_folded"


class ChangeLog:
    """A change log keyed by station and poll time, with the given value columns.

    Batch n writes its changes as version 2n and compactions as 2n + 1, so both are safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, value_types: dict[str, str]):
        self._table = Location(spark, path)
        self._value_types = value_types
        self._own_steps: set[int] = set()

    def _numbers(self, day: date, prefix: str) -> list[int]:
        names = (self._table / f"{INGEST_DATE_COL}={day}").names(f"{prefix}=*")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _steps(self, day: date, before_batch: float) -> list[int]:
        """Return a day's versions before `before_batch`, starting from its latest compaction."""
        compactions = [
            version
            for version in self._numbers(day, _COMPACTION_MARKER)
            if version // 2 < before_batch
        ]
        base_version = max(compactions, default=0)
        return [
            v
            for v in self._numbers(day, BATCH_ID_COL)
            if v >= base_version and v // 2 < before_batch
        ]

    def _folder(self, day: date, version: int) -> Location:
        return self._table / f"{INGEST_DATE_COL}={day}" / f"{BATCH_ID_COL}={version}"

    def days(self) -> list[date]:
        return list_partition_dates(self._table.spark, self._table.path)

    def read(
        self,
        spark: SparkSession,
        days: Iterable[date],
        before_batch: float = float("inf"),
    ) -> DataFrame:
        """Read the latest rows for `days`. Only days with multiple versions are deduplicated."""
        single_version_paths, multi_version_paths = [], []
        for day in days:
            paths = [
                self._folder(day, version).path
                for version in self._steps(day, before_batch)
            ]
            (multi_version_paths if len(paths) > 1 else single_version_paths).extend(
                paths
            )
        columns = {**_KEY_TYPES, **self._value_types}
        single_version_df, multi_version_df = (
            read_partitions(
                spark, self._table.path, {**columns, **BATCH_PARTITIONS}, paths
            )
            for paths in (single_version_paths, multi_version_paths)
        )
        latest_values = [
            F.max_by(name, BATCH_ID_COL).alias(name) for name in self._value_types
        ]
        return single_version_df.select(*columns).unionByName(
            multi_version_df.groupBy(*_KEY_TYPES).agg(*latest_values)
        )

    def _write(self, df: DataFrame, version: int) -> None:
        append_batch(df, self._table.path, version)
        self._own_steps.add(version)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        self._write(changes, 2 * batch_id)

    def fold(self, spark: SparkSession, before_day: date, batch_id: int) -> None:
        """Compact partitions before `before_day` and delete this run's superseded versions."""
        days_to_compact = []
        for day in (day for day in self.days() if day < before_day):
            base_version = min(self._steps(day, batch_id), default=0)
            for version in self._numbers(day, BATCH_ID_COL):
                if version < base_version and version in self._own_steps:
                    self._folder(day, version).remove()
            if (
                len([v for v in self._steps(day, batch_id + 1) if v <= 2 * batch_id])
                > 1
            ):
                days_to_compact.append(day)
        if days_to_compact:
            version = 2 * batch_id + 1
            self._write(self.read(spark, days_to_compact), version)
            for day in days_to_compact:
                (
                    self._table
                    / f"{INGEST_DATE_COL}={day}"
                    / f"{_COMPACTION_MARKER}={version}"
                ).write_text()
