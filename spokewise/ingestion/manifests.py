"""Feed discovery: extract feed URLs from each group's root manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.json_values import Envelope, json_string, with_parsed_payload
from spokewise.schemas import FETCHED_AT_COL
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import MANIFESTS, read_documents

_FEED_ENTRY_SCHEMA = "struct<name: variant, url: variant>"


def extract_feed_urls(manifests: DataFrame, language: str = "en") -> DataFrame:
    """Return one row per valid manifest and feed name, keeping the last URL for duplicate names.

    A manifest is valid if it lists feeds in `language` and all of them have a name and a URL.
    Rows from each group's latest valid manifest are flagged as current.
    """
    envelope = Envelope(("data", language, "feeds"), _FEED_ENTRY_SCHEMA)
    feeds = F.transform(
        F.col("body.data")[language]["feeds"],
        lambda feed: F.struct(
            json_string(feed["name"]).alias("feed_name"),
            json_string(feed["url"]).alias("url"),
        ),
    )
    is_complete = F.forall(
        "feeds", lambda feed: feed.feed_name.isNotNull() & feed.url.isNotNull()
    )
    valid_manifests = checkpoint_rows(
        with_parsed_payload(manifests, envelope)
        .select("doc_id", "group_id", FETCHED_AT_COL, feeds.alias("feeds"))
        .filter((F.array_size("feeds") > 0) & is_complete)
    )
    recency_key = F.struct(FETCHED_AT_COL, "doc_id")
    latest_per_group = valid_manifests.groupBy("group_id").agg(
        F.max(recency_key).alias("newest")
    )
    return (
        valid_manifests.select("*", F.posexplode("feeds").alias("position", "feed"))
        .groupBy("doc_id", "group_id", FETCHED_AT_COL, "feed.feed_name")
        .agg(F.max_by("feed.url", "position").alias("url"))
        .join(latest_per_group, "group_id")
        .withColumn("is_current", recency_key == F.col("newest"))
        .select("doc_id", "feed_name", "url", "group_id", FETCHED_AT_COL, "is_current")
    )


def feed_manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English feed URLs from all valid manifests, flagging the current ones."""
    return extract_feed_urls(read_documents(spark, data_dir, MANIFESTS))
