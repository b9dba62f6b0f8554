"""Landing: ingest the poller's JSON files into the document tables read by the load jobs.

The poller saves each response unmodified, with its UTC poll time in the file name:

    RESPONSES/status_feed/7/raw_20230131T150007Z.json

The directories identify the feed table and station group. Systems without groups omit the group ID.
Files must appear atomically, so the poller writes to a temporary name and then renames.
"""

import logging
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.clock import utc_date
from spokewise.schemas import ARRIVAL_DATE_COL, FETCHED_AT_COL
from spokewise.sources.folders import Location
from spokewise.sources.tables import FEEDS, table_path
from spokewise.streaming.batches import trigger

logger = logging.getLogger(__name__)

_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# A document ID is the group ID followed by the poll time as ten-digit epoch seconds.
_IDS_PER_GROUP = 10**10


class InvalidFileCounts(NamedTuple):
    """Counts of a feed's JSON files that are empty or have no poll time in their name."""

    empty: int
    misnamed: int


def _parse_poll_time() -> Column:
    timestamp_str = F.regexp_extract("path", r"/raw_(\d{8}T\d{6}Z)\.json$", 1)
    return F.try_to_timestamp(timestamp_str, F.lit("yyyyMMdd'T'HHmmssX"))


def _parse_group_id() -> Column:
    return F.zeroifnull(
        F.regexp_extract("path", r"/(\d+)/[^/]*$", 1).try_cast("bigint")
    )


def files_to_documents(files: DataFrame) -> DataFrame:
    """Convert `binaryFile` rows to landed documents, dropping files with no poll time in their name."""
    return files.select(
        (_parse_group_id() * _IDS_PER_GROUP + F.unix_seconds(_parse_poll_time())).alias(
            "doc_id"
        ),
        _parse_group_id().alias("group_id"),
        _parse_poll_time().alias(FETCHED_AT_COL),
        F.col("modificationTime").alias("landed_at_utc"),
        F.col("content").cast("string").alias("payload"),
    ).filter(F.isnotnull(FETCHED_AT_COL))


def _list_feed_folders(spark: SparkSession, responses_dir: str) -> list[str]:
    feeds = [
        feed for feed in FEEDS if (Location(spark, responses_dir) / feed).is_folder()
    ]
    if not feeds:
        raise FileNotFoundError(
            f"{responses_dir} has none of the folders {', '.join(FEEDS)}"
        )
    return feeds


def _placeholder_location(spark: SparkSession, data_dir: str, feed: str) -> Location:
    return Location(spark, data_dir) / "landing" / "empty_responses" / feed


def record_invalid_files(
    spark: SparkSession, responses_dir: str, data_dir: str
) -> dict[str, InvalidFileCounts]:
    """Count and log each feed's empty and misnamed files, and write placeholders for empty ones.

    Spark lists zero-byte files but returns no rows for them. Each therefore gets a placeholder,
    which lands as a document with an empty payload and is later rejected as unreadable.
    """
    counts = {}
    for feed in _list_feed_folders(spark, responses_dir):
        files = spark.read.load(
            f"{responses_dir}/{feed}", "binaryFile", **_FILE_OPTIONS
        )
        paths = pa.array(files.inputFiles(), pa.string())
        file_listing = spark.createDataFrame(pa.table({"path": paths}))
        name = F.concat_ws("/", _parse_group_id(), F.substring_index("path", "/", -1))
        empty_files = (
            file_listing.filter(_parse_poll_time().isNotNull())
            .select(name)
            .subtract(files.select(name))
        )
        placeholders = [
            _placeholder_location(spark, data_dir, feed) / name
            for (name,) in empty_files.collect()
        ]
        for placeholder in placeholders:
            if not placeholder.exists():
                temp_file = Location(spark, f"{placeholder.path}.part")
                temp_file.write_text("empty", overwrite=True)
                temp_file.move_to(placeholder)
        counts[feed] = InvalidFileCounts(
            len(placeholders), file_listing.filter(_parse_poll_time().isNull()).count()
        )
        if any(counts[feed]):
            logger.warning("%s/%s: %s", responses_dir, feed, counts[feed])
    return counts


def start_landing(
    spark: SparkSession,
    responses_dir: str,
    data_dir: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query per feed that appends each new response file to its table once.

    Call `record_invalid_files` beforehand, and periodically while the queries run.
    """

    def start_query(feed: str) -> StreamingQuery:
        placeholder_dir = _placeholder_location(spark, data_dir, feed)
        placeholder_dir.make_folder()
        responses, placeholders = (
            spark.readStream.load(folder, "binaryFile", _FILE_SCHEMA, **_FILE_OPTIONS)
            for folder in (f"{responses_dir}/{feed}", placeholder_dir.path)
        )
        return (
            files_to_documents(
                responses.unionByName(placeholders.withColumn("content", F.lit(b"")))
            )
            .withColumn(ARRIVAL_DATE_COL, utc_date(F.current_timestamp()))
            .writeStream.option("checkpointLocation", f"{data_dir}/landing/{feed}")
            .trigger(**trigger(trigger_interval))
            .start(
                table_path(data_dir, feed),
                format="parquet",
                partitionBy=ARRIVAL_DATE_COL,
            )
        )

    return [start_query(feed) for feed in _list_feed_folders(spark, responses_dir)]
