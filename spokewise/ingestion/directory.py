"""Station directory: each station's current description and its version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import utc_date
from spokewise.ingestion.documents import INFORMATION, station_entries
from spokewise.schemas import FETCHED_AT_COL, STATION_COL
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import Layout, find_published, publish, publish_job_table
from spokewise.sources.tables import read_documents

DESCRIPTION_COLUMNS = ("name", "short_name", "lat", "lon", "capacity")
_STATION_LAYOUT = Layout(cluster_by=(STATION_COL,))


def _extract_station_entries(information: DataFrame) -> DataFrame:
    return station_entries(information, INFORMATION).filter(F.isnotnull(STATION_COL))


def upsert_directory(information: DataFrame, target: str) -> DataFrame:
    """Upsert information documents into the station directory in `target` and return the result.

    Stored rows retain their fetch time, document ID and entry position, so they are ranked the
    same way as new entries. This makes the upsert idempotent and independent of document order.
    """
    recency_cols = ("last_seen_utc", "doc_id", "entry_position")
    candidates = (
        _extract_station_entries(information)
        .withColumns(
            {
                "first_seen_utc": F.col(FETCHED_AT_COL),
                "last_seen_utc": F.col(FETCHED_AT_COL),
            }
        )
        .select(STATION_COL, "first_seen_utc", *recency_cols, *DESCRIPTION_COLUMNS)
    )
    path = f"{target}/station_directory"
    existing = find_published(information.sparkSession, path)
    if existing is not None:
        candidates = candidates.unionByName(existing)
    merged = candidates.groupBy(STATION_COL).agg(
        F.min("first_seen_utc").alias("first_seen_utc"),
        F.max(F.struct(*recency_cols, *DESCRIPTION_COLUMNS)).alias("newest"),
    )
    directory = publish(
        merged.select(STATION_COL, "first_seen_utc", "newest.*"), path, _STATION_LAYOUT
    )
    return directory.select(
        STATION_COL, *DESCRIPTION_COLUMNS, "doc_id", "first_seen_utc", "last_seen_utc"
    )


def build_description_history(information: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each station's description."""
    latest_entry = F.max_by(
        F.struct(*DESCRIPTION_COLUMNS), F.struct("doc_id", "entry_position")
    )
    df = (
        _extract_station_entries(information)
        .groupBy(STATION_COL, FETCHED_AT_COL)
        .agg(latest_entry.alias("description"))
    )

    # Drop unchanged rows within each month first to keep the full-history window small.
    monthly_window = Window.partitionBy(
        STATION_COL, F.trunc(utc_date(FETCHED_AT_COL), "month")
    ).orderBy(FETCHED_AT_COL)
    station_window = Window.partitionBy(STATION_COL).orderBy(FETCHED_AT_COL)
    for window in (monthly_window, station_window):
        df = df.withColumn("before", F.lag("description").over(window))
        df = df.filter(~F.equal_null("description", "before"))

    valid_to = F.lead(FETCHED_AT_COL).over(station_window)
    return df.select(
        STATION_COL,
        F.row_number().over(station_window).cast("bigint").alias("version"),
        "description.*",
        F.col(FETCHED_AT_COL).alias("valid_from_utc"),
        valid_to.alias("valid_to_utc"),
        valid_to.isNull().alias("is_current"),
    )


def station_directory_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert landed station information into the directory, keeping one current row per station."""
    information = read_documents(spark, data_dir, INFORMATION.name)
    return upsert_directory(information, target or create_scratch_dir(spark))


def station_information_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the history of station name, location and capacity changes, with validity intervals."""
    versions = build_description_history(
        read_documents(spark, data_dir, INFORMATION.name)
    )
    return publish_job_table(
        target, "station_information_history", versions, _STATION_LAYOUT
    )
