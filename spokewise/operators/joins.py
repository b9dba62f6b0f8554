"""Join and shuffle helpers for cases where compression makes Spark's size estimates unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
# Conservative estimates of the hash table overhead per row and per field.
_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small, otherwise a sort-merge join. Assumes a flat schema.

    Estimating the size triggers a full scan, so `df` should be cheap to read again.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    (size_bytes,) = df.agg(
        F.sum(F.octet_length(F.concat_ws("", *string_cols)) + fixed_bytes)
    ).first()
    return df.hint("broadcast" if (size_bytes or 0) <= BROADCAST_BYTES else "merge")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns` with an explicit partition count.

    Similar rows compress very well, so AQE would otherwise coalesce the partitions again.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)
