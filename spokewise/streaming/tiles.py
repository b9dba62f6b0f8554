"""Live dashboard tiles built on native streaming aggregations: station state and zone trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.geo import lookup_zone
from spokewise.functions.stock import is_operating
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    POLL_TIME_COL,
    STATION_COL,
    TOTAL_CAPACITY_COL,
    ZONE_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.live_tables import read_live_table
from spokewise.sources.scratch import create_scratch_dir
from spokewise.streaming.batches import start_job, make_upsert_writer
from spokewise.streaming.rewrites import stream_append_only_snapshots

TREND_LENGTH = "60 minutes"
TREND_STEP = "15 minutes"


def start_station_state(
    snapshots: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest row for each station, breaking ties by fewest bikes, then fewest docks."""
    state_columns = (
        POLL_TIME_COL,
        "feed_last_updated_utc",
        BIKES_COL,
        DOCKS_COL,
        "is_installed",
        "is_renting",
    )
    sort_key = F.struct(
        -F.unix_micros(POLL_TIME_COL),
        -F.unix_micros("feed_last_updated_utc"),
        F.isnull(BIKES_COL),
        BIKES_COL,
        F.isnull(DOCKS_COL),
        DOCKS_COL,
        "is_installed",
        "is_renting",
        POLL_TIME_COL,
        "feed_last_updated_utc",
    )
    states = snapshots.groupBy(STATION_COL).agg(
        F.min(sort_key).alias("state"),
        F.min(POLL_TIME_COL).alias("first_seen_utc"),
        F.count("*").alias("rows_seen"),
    )
    states = states.select(
        STATION_COL,
        *[f"state.{c}" for c in state_columns],
        "first_seen_utc",
        "rows_seen",
    )
    upsert = make_upsert_writer(f"{target}/station_state", STATION_COL)
    return start_job(states, upsert, target, every, output_mode="update")


def read_station_state(spark: SparkSession, target: str) -> DataFrame:
    return read_live_table(spark, f"{target}/station_state")


def start_zone_trend(
    snapshots: DataFrame,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert availability over one-hour sliding windows, with one state row per zone and window."""
    windowed_df = (
        snapshots.filter(
            is_operating() & F.isnotnull(BIKES_COL) & F.isnotnull(TOTAL_CAPACITY_COL)
        )
        .withColumn(ZONE_COL, lookup_zone(settings.zones))
        .groupBy(
            ZONE_COL,
            F.window(POLL_TIME_COL, TREND_LENGTH, TREND_STEP)["start"].alias(
                "period_start_utc"
            ),
        )
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if(LOW_BIKES_COL).alias("low_bike_rows"),
            F.try_divide(F.sum(BIKES_COL), F.sum(TOTAL_CAPACITY_COL)).alias(
                "availability"
            ),
        )
    )
    upsert = make_upsert_writer(f"{target}/zone_trend", ZONE_COL, "period_start_utc")
    return start_job(windowed_df, upsert, target, every, output_mode="update")


def read_zone_trend(spark: SparkSession, target: str) -> DataFrame:
    return read_live_table(spark, f"{target}/zone_trend")


def stream_station_state(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the last known state of every station, including those offline or no longer polled."""
    target = target or create_scratch_dir(spark)
    snapshots = stream_append_only_snapshots(spark, data_dir, target)
    start_station_state(snapshots, target, every).awaitTermination()
    return read_station_state(spark, target)


def stream_sliding_zone_availability(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track capacity-weighted zone availability over one-hour windows sliding every 15 minutes."""
    target = target or create_scratch_dir(spark)
    snapshots = stream_append_only_snapshots(spark, data_dir, target)
    start_zone_trend(snapshots, target, settings, every).awaitTermination()
    return read_zone_trend(spark, target)
