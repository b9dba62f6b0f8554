"""Additive schema evolution: add columns to a mart without rewriting existing partitions."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.folders import Location
from spokewise.sources.sinks import Layout, overwrite_partitions


def read_evolved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a partitioned table with schema merging, or return None if it has no partitions.

    Columns added later are null in older rows.
    """
    if not Location(spark, path).names("*=*"):
        return None
    return spark.read.option("mergeSchema", True).parquet(path)


def append_days(df: DataFrame, path: str, layout: Layout) -> DataFrame:
    """Write full daily partitions, including any new columns, and return the merged table.

    The write is idempotent and leaves other partitions untouched. Raises ValueError if an existing
    column is missing or its type has changed.
    """
    existing_df = read_evolved_table(df.sparkSession, path)
    new_types = dict(df.dtypes)
    if existing_df is not None:
        existing_types = existing_df.drop(*layout.partition_by).dtypes
        incompatible = [
            name
            for name, data_type in existing_types
            if new_types.get(name) != data_type
        ]
        if incompatible:
            raise ValueError(
                f"columns can only be added; missing or changed: {incompatible}"
            )
    overwrite_partitions(df, path, layout)
    table = read_evolved_table(df.sparkSession, path)
    if table is None:
        return df.limit(0)
    return table.unionByName(df.limit(0), allowMissingColumns=True).select(*df.columns)
