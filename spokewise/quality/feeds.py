"""Checks on landed documents: validity, schema drift, orphan stations and delivery latency."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    ONE_DAY,
    SECOND,
    elapsed,
    period_number,
    period_start,
)
from spokewise.functions.conditions import first_match
from spokewise.functions.json_values import Envelope, json_string, with_parsed_payload
from spokewise.ingestion.documents import (
    INFORMATION,
    STATION_FEEDS,
    STATION_LIST,
    Feed,
    check_documents,
)
from spokewise.operators.running import with_running_aggregate
from spokewise.schemas import FETCHED_AT_COL, POLL_TIME_COL, STATION_COL
from spokewise.sources.tables import (
    STATUS_FEED,
    read_documents,
    read_snapshots,
    read_table,
)

LATE_AFTER_SECONDS = 1800

_GENERIC_ENVELOPE = Envelope(STATION_LIST, "map<string, variant>")


def _check_both_feeds(
    spark: SparkSession, data_dir: str, check_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    results = [
        check_fn(read_documents(spark, data_dir, feed.name), feed)
        for feed in STATION_FEEDS
    ]
    return reduce(DataFrame.unionByName, results)


def _validate_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    entry_count = F.array_size("body.data.stations").cast("bigint").alias("entry_count")
    validated = check_documents(documents, feed)
    return validated.select("feed", "doc_id", "verdict", entry_count, "missing_fields")


def feed_document_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed station document and list its missing standard fields."""
    return _check_both_feeds(spark, data_dir, _validate_documents)


def _deduplicate_fields(entry: Column) -> Column:
    """Return an entry's key-value pairs, keeping the last value of each duplicate key."""
    reversed_keys = F.reverse(F.map_keys(entry))
    deduplicated = F.filter(
        F.reverse(F.map_entries(entry)),
        lambda field, index: F.array_position(reversed_keys, field["key"]) == index + 1,
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(entry))) < F.size(entry)
    return F.when(has_duplicates, deduplicated).otherwise(F.map_entries(entry))


def _profile_fields(documents: DataFrame, feed: Feed) -> DataFrame:
    fields = F.inline(_deduplicate_fields(F.col("entry"))).alias("field", "value")
    counts_per_document = (
        with_parsed_payload(documents, _GENERIC_ENVELOPE)
        .select(
            "doc_id", FETCHED_AT_COL, F.explode("body.data.stations").alias("entry")
        )
        .select("doc_id", FETCHED_AT_COL, fields)
        .groupBy("doc_id", FETCHED_AT_COL, "field")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.is_variant_null("value")).alias("nulls"),
        )
    )
    return counts_per_document.groupBy(F.lit(feed.name).alias("feed"), "field").agg(
        F.col("field").isin(*feed.fields).alias("is_standard"),
        F.count("*").alias("documents"),
        F.sum("entries").alias("entries"),
        F.sum("nulls").alias("null_entries"),
        F.min(FETCHED_AT_COL).alias("first_seen_utc"),
        F.max(FETCHED_AT_COL).alias("last_seen_utc"),
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each feed field was first and last seen, and whether ingestion loads it."""
    return _check_both_feeds(spark, data_dir, _profile_fields)


def orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that appear in either the snapshots or the information feed, but not both."""
    information = read_documents(spark, data_dir, INFORMATION.name)
    listings = (
        with_parsed_payload(information, INFORMATION.envelope)
        .select(
            FETCHED_AT_COL, F.explode(f"body.data.stations.{STATION_COL}").alias("id")
        )
        .select(json_string(F.col("id")), FETCHED_AT_COL, F.lit(False))
    )
    polls = read_snapshots(spark, data_dir).select(
        STATION_COL, POLL_TIME_COL, F.lit(True).alias("is_polled")
    )
    orphan_rules = [
        ("never_listed", F.bool_and("is_polled")),
        ("never_polled", ~F.some("is_polled")),
    ]
    return (
        polls.union(listings)
        .groupBy(STATION_COL)
        .agg(
            first_match(orphan_rules).alias("problem"),
            F.count("*").alias("occurrences"),
            F.min(POLL_TIME_COL).alias("first_seen_utc"),
            F.max(POLL_TIME_COL).alias("last_seen_utc"),
        )
        .dropna(subset=[STATION_COL, "problem"])
    )


def feed_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, redelivered and out-of-order (within a group) status documents per fetch hour."""
    documents = read_table(spark, data_dir, STATUS_FEED)
    fetch_keys = ["group_id", FETCHED_AT_COL]
    arrival_times = with_running_aggregate(
        documents.groupBy(*fetch_keys).agg(
            F.min("landed_at_utc").alias("first_landing")
        ),
        name="overtaken_at",
        combine=F.min,
        value="first_landing",
        keys=["group_id"],
        order=[F.desc(FETCHED_AT_COL)],
        bucket=-period_number(FETCHED_AT_COL, ONE_DAY),
    )
    delay_seconds = elapsed(FETCHED_AT_COL, "landed_at_utc", SECOND)
    return (
        documents.join(arrival_times, fetch_keys)
        .groupBy(period_start(FETCHED_AT_COL, HOUR).alias("fetch_hour_utc"))
        .agg(
            F.count("*").alias("documents"),
            (F.count("*") - F.count_distinct(*fetch_keys)).alias("redeliveries"),
            F.count_if(F.col("overtaken_at") < F.col("landed_at_utc")).alias(
                "out_of_order"
            ),
            F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
