"""Skew-resistant `lag` that distributes the rows of hot keys across multiple tasks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR, period_number
from spokewise.operators.joins import spread
from spokewise.sources.scratch import checkpoint_rows

PREVIOUS_COL = "previous"

# Keys with at most this many rows are sorted in a single task.
HOT_KEY_ROWS = 100_000
_NUM_BUCKETS = 16_384
_NUM_SALTS = 4096


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of `key` that have too many rows for one task. Reads only that column.

    Rows are counted per hash bucket to keep the shuffle small, then per key in oversized buckets only.
    The threshold scales with table size, which caps the number of hot keys at half the bucket count.
    """

    def collect_counts_above(
        df: DataFrame, group_col: Column, threshold: float
    ) -> dict:
        return dict(
            df.groupBy(group_col).count().filter(F.col("count") > threshold).collect()
        )

    bucket = F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))
    large_bucket_counts = collect_counts_above(rows, bucket, HOT_KEY_ROWS)
    threshold = max(HOT_KEY_ROWS, 2 * sum(large_bucket_counts.values()) / _NUM_BUCKETS)
    hot_buckets = [
        bucket_id
        for bucket_id, count in large_bucket_counts.items()
        if count > threshold
    ]
    if not hot_buckets:
        return []
    return list(
        collect_counts_above(
            rows.filter(bucket.isin(hot_buckets)), F.col(key), threshold
        )
    )


def with_previous_row(
    rows: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    tie_breakers: Sequence[str],
    hot: list,
) -> DataFrame:
    """Add `previous`, a struct of the `sort_cols` values from the preceding row with the same key.

    Rows are ordered by `sort_cols`, which must start with a timestamp, then by `tie_breakers`.
    Regular keys need one shuffle. Keys in `hot` are salted to give the same result with smaller tasks.
    """
    key_window = Window.partitionBy(key).orderBy(*sort_cols, *tie_breakers)
    previous_row = F.lag(F.struct(*sort_cols)).over(key_window)
    if not hot:
        return rows.withColumn(PREVIOUS_COL, previous_row)
    is_hot = F.col(key).isin(hot).eqNullSafe(True)
    regular_df = rows.filter(~is_hot).withColumn(PREVIOUS_COL, previous_row)
    return regular_df.unionByName(
        _with_previous_row_salted(rows.filter(is_hot), key, sort_cols, tie_breakers)
    )


def _with_previous_row_salted(
    rows: DataFrame, key: str, sort_cols: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Compute the lag within salted groups, then resolve boundary rows over wider windows.

    Rows with equal `sort_cols` supply the same lag value, so they can be salted arbitrarily. The
    first row of each salted group goes to an hourly window, and the first and last row of each hour
    to a window over the whole key. All other rows are shuffled once, as for a regular key.
    """
    values = F.struct(*sort_cols)
    salted_key = (key, *sort_cols, "_salt")
    salted_window = Window.partitionBy(*salted_key).orderBy(*tie_breakers, "_salt")
    rows = spread(
        rows.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS), *salted_key
    )
    # The salt depends on the input partitioning, so checkpoint to give both branches the same rows.
    rows = checkpoint_rows(
        rows.withColumn(PREVIOUS_COL, F.lag(values).over(salted_window))
    )
    resolved_dfs = [rows.filter(F.isnotnull(PREVIOUS_COL))]
    boundary_df = rows.filter(F.isnull(PREVIOUS_COL))

    order = (*sort_cols, *tie_breakers, PREVIOUS_COL, "_salt")
    hour_window = Window.partitionBy(key, period_number(sort_cols[0], HOUR)).orderBy(
        *order
    )
    previous_row = F.lag(values).over(hour_window)
    next_row = F.lead(values).over(hour_window)
    boundary_df = boundary_df.withColumns(
        {
            PREVIOUS_COL: previous_row,
            "_is_end": previous_row.isNull() | next_row.isNull(),
        }
    )
    resolved_dfs.append(boundary_df.filter("NOT _is_end"))

    previous_row = F.lag(values).over(Window.partitionBy(key).orderBy(*order))
    resolved_dfs.append(
        boundary_df.filter("_is_end").withColumn(
            PREVIOUS_COL, F.coalesce(PREVIOUS_COL, previous_row)
        )
    )
    return reduce(
        DataFrame.unionByName, [df.drop("_salt", "_is_end") for df in resolved_dfs]
    )
