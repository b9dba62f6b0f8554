"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.folders import Location
from spokewise.sources.tables import table_path

_SMALL_FILE_BYTES = 64 * 2**20


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it isn't processed by one task."""
    table = Location(spark, table_path(data_dir, "documents"))
    documents = spark.read.parquet(table.path)
    if not table.is_folder() and table.file_size() <= _SMALL_FILE_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pages"))
