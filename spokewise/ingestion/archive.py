"""Raw archive of unmodified feed responses, for auditing and replaying loads.

Stored as gzipped JSON Lines, one document per line, partitioned by feed and UTC fetch date.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import utc_date
from spokewise.schemas import DOCUMENT_TYPES, FETCHED_AT_COL, to_ddl
from spokewise.sources.folders import Location
from spokewise.sources.polls import get_time_span
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import Layout
from spokewise.sources.tables import FEEDS, read_table

# JSON cannot represent payloads that are not valid UTF-8, so those are stored as base64.
_ARCHIVE_TYPES = {
    **DOCUMENT_TYPES,
    "payload_base64": "binary",
    "feed": "string",
    "fetch_date": "date",
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_LAYOUT = Layout(("feed", "fetch_date"), (FETCHED_AT_COL,))


def _read_json_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(_ARCHIVE_TYPES))
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(archive_dir)
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived documents with their original payloads and `feed` name."""
    payload = F.coalesce("payload", F.col("payload_base64").cast("string"))
    restored = _read_json_lines(spark, archive_dir).withColumn("payload", payload)
    return restored.select("feed", *DOCUMENT_TYPES)


def archive_documents(feeds: dict[str, DataFrame], archive_dir: str) -> None:
    """Append documents not yet archived, scanning only the partitions in their date range."""
    documents = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(feed).alias("feed"), *DOCUMENT_TYPES)
            for feed, df in feeds.items()
        ],
    ).withColumn("fetch_date", utc_date(FETCHED_AT_COL))
    spark = documents.sparkSession
    if Location(spark, archive_dir).names() and (
        span := get_time_span(documents, FETCHED_AT_COL)
    ):
        partition_filter = F.col("fetch_date").between(
            span.first.date(), span.last.date()
        )
        archived = _read_json_lines(spark, archive_dir).filter(partition_filter)
        documents = documents.join(archived, ["feed", "doc_id"], "left_anti")
    is_utf8 = F.is_valid_utf8("payload")
    records = documents.withColumns(
        {
            "payload": F.when(is_utf8, F.col("payload")),
            "payload_base64": F.when(~is_utf8, F.col("payload").cast("binary")),
        }
    )
    _LAYOUT.writer(records).options(**_JSON_OPTIONS).json(
        archive_dir, mode="append", compression="gzip"
    )


def archive_raw_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive all three feeds, then read back each document's payload size and SHA-256 digest."""
    target = target or create_scratch_dir(spark)
    archive_documents(
        {feed: read_table(spark, data_dir, feed) for feed in FEEDS}, target
    )
    return read_archive(spark, target).select(
        "feed",
        "doc_id",
        "group_id",
        FETCHED_AT_COL,
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )
