"""Temporary Spark config overrides for one job step. They affect performance, never results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Config keys for the compressed bytes per task in file scans and shuffle reads, respectively.
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Rows can expand to 40x their compressed size during a sort or aggregation.
SMALL_TASK_BYTES = 8 * 2**20

_lock = Lock()
_active_overrides: Counter = Counter()
_original_values: dict[tuple, str | None] = {}


@contextmanager
def _override_conf(
    spark: SparkSession, name: str, adjust: Callable[[str | None], str]
) -> Iterator[None]:
    """Temporarily override a config value. If contexts overlap, the last to exit restores it."""
    key = (spark._jsparkSession, name)
    with _lock:
        if key not in _original_values:
            original = spark.conf.get(name, None)
            spark.conf.set(name, adjust(original))
            _original_values[key] = original
        _active_overrides[key] += 1
    try:
        yield
    finally:
        with _lock:
            _active_overrides[key] -= 1
            if not _active_overrides[key]:
                del _active_overrides[key]
                if (original := _original_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


@contextmanager
def with_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the cluster or caller has not set."""
    with ExitStack() as stack:
        for name, value in defaults.items():
            stack.enter_context(
                _override_conf(
                    spark, name, lambda current, value=value: current or value
                )
            )
        yield


def limit_task_size(spark: SparkSession, conf_key: str) -> AbstractContextManager[None]:
    """Temporarily cap the partition size so that a task's rows fit in memory.

    `conf_key` is `MAX_PARTITION_BYTES_KEY` or `ADVISORY_PARTITION_SIZE_KEY`.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes

    def cap_size(current: str | None) -> str:
        return (
            current
            if current and parse_bytes(current) < SMALL_TASK_BYTES
            else str(SMALL_TASK_BYTES)
        )

    return _override_conf(spark, conf_key, cap_size)
