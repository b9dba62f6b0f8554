"""Shared DataFrame helpers for preserving input columns and handling data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot above this row count. Only the most frequent keys are salted, which bounds what is
# collected to the driver; any remaining hot key holds less than 0.1% of the rows.
HOT_KEY_ROW_THRESHOLD = 1_000
MAX_HOT_KEYS = 1_000
NUM_SALTS = 256

_BUCKET_BITS = 10


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with working columns."""
    aliased_columns = [column.alias(name) for name, column in working_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unwrap_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing fields of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        *result_columns,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread their rows across tasks.

    The salt is derived from `spread_by`, which should vary within a key. Detecting hot keys takes
    an extra pass over `df`, so it should be cheap to re-read.
    """
    key_counts = (
        df.groupBy(join_key).count().filter(F.col("count") > HOT_KEY_ROW_THRESHOLD)
    )
    hot_keys = [
        row[join_key]
        for row in key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    num_salts = F.when(F.col(join_key).isin(hot_keys), NUM_SALTS).otherwise(1)
    df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.join(lookup_df, [join_key, "_salt"], how).drop("_salt")


def with_shuffled_offset(
    df: DataFrame, group_key: str, sort_hash: Column, tiebreaker: str, size: Column
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `size` within each group.

    Rows are ordered by `sort_hash`, a 64-bit hash, and then by `tiebreaker`. The hash's leading
    bits split each group into 1,024 buckets, and a row's offset is its bucket's start plus its
    offset within the bucket. This avoids sorting a whole group in one task.
    """
    df = df.withColumn("_order", sort_hash)
    df = df.withColumn("_bucket", F.shiftright("_order", 64 - _BUCKET_BITS))
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(group_key).orderBy("_bucket").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(group_key, "_bucket")
        .orderBy("_order", tiebreaker)
        .rowsBetween(*preceding_frame)
    )

    bucket_sizes = df.groupBy(group_key, "_bucket").agg(F.sum(size).alias("_size"))
    bucket_offsets = bucket_sizes.select(
        group_key, "_bucket", F.sum("_size").over(bucket_window).alias("_start")
    )
    offset = F.zeroifnull("_start") + F.zeroifnull(F.sum(size).over(row_window))
    result_df = df.join(bucket_offsets, [group_key, "_bucket"]).withColumn(
        "offset", offset
    )
    return result_df.drop("_order", "_bucket", "_start")
