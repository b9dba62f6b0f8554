"""Running aggregates, row numbers and ranks over groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.operators.joins import broadcast_if_small
from spokewise.sources.scratch import checkpoint_rows

RANGE_COL = "_range"


def partition_by_range(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Split `df` into range partitions of similar size and store the partition id in `RANGE_COL`.

    Range boundaries are sampled, so the result is checkpointed to keep the ids stable.
    """
    return checkpoint_rows(
        df.repartitionByRange(*order).withColumn(RANGE_COL, F.spark_partition_id())
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    combine: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    bucket: Column | None = None,
) -> DataFrame:
    """Add the sum, min or max of `value` over each key's preceding rows; null for its first row.

    Each bucket is scanned independently, seeded with the combined subtotals of earlier buckets, so
    the per-key window holds only one row per bucket. `bucket` must be non-decreasing in `order`,
    e.g. the date of a timestamp. If omitted, buckets of similar size are derived by sampling.
    """
    if not keys:
        keyed_df = df.withColumn("_whole", F.lit(True))
        return with_running_aggregate(
            keyed_df, name, combine, value, ["_whole"], order, bucket
        ).drop("_whole")
    if bucket is None:
        df = partition_by_range(df, *keys, *order)
    else:
        df = df.withColumn(RANGE_COL, bucket)
    df = df.withColumns({"_value": as_column(value), "_is_row": F.lit(True)})

    def aggregate_preceding(
        partition_cols: Sequence[str], *sort_cols: ColumnOrName
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return combine("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    subtotals_df = df.groupBy(*keys, RANGE_COL).agg(combine("_value").alias("_value"))
    seed_df = subtotals_df.withColumns(
        {"_value": aggregate_preceding(keys, RANGE_COL), "_is_row": F.lit(False)}
    )
    return (
        df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(name, aggregate_preceding([*keys, RANGE_COL], "_is_row", *order))
        .filter("_is_row")
        .drop(RANGE_COL, "_value", "_is_row")
    )


def with_offset(
    df: DataFrame,
    name: str,
    size: Column,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the sum of `size` over each key's preceding rows. A size of 1 gives 0-based row numbers."""
    running_sum_df = with_running_aggregate(df, name, F.sum, size, keys, order)
    return running_sum_df.withColumn(name, F.coalesce(name, F.lit(0)))


def with_rank(df: DataFrame, name: str, key: str, value: str) -> DataFrame:
    """Add the SQL rank by ascending `value`, nulls last, within each non-null key.

    Only each key's distinct values are sorted, so this suits low-cardinality values such as ratios.
    If the rank table is small enough to broadcast, the input rows are not shuffled.
    """
    rank_window = Window.partitionBy(key).orderBy(F.asc_nulls_last(value))
    ranks_df = checkpoint_rows(
        df.groupBy(key, value)
        .count()
        .select(
            F.col(key).alias("_key"),
            F.col(value).alias("_value"),
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias(name),
        )
    )
    join_condition = (F.col(key) == F.col("_key")) & F.col(value).eqNullSafe(
        F.col("_value")
    )
    return df.join(broadcast_if_small(ranks_df), join_condition, "left").drop(
        "_key", "_value"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows per key with a 1-based `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_n_df = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return top_n_df.withColumn("place", F.col("place").cast("bigint"))
