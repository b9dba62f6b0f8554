"""How often, how long and where stations run out of bikes or docks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import MINUTE, LocalTime, elapsed
from spokewise.functions.conditions import first_match, holds
from spokewise.functions.flow import STEP_LOOKBACK, is_valid_step
from spokewise.functions.geo import lookup_zone
from spokewise.functions.stock import LOW_PERCENT, is_operating
from spokewise.operators.running import top_n_per_key
from spokewise.operators.timeline import SLICE_COL, drop_overlap_rows, slice_window
from spokewise.reports.readings import get_sliced_readings, get_reading_steps
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    POLL_TIME_COL,
    STATION_COL,
    ZONE_COL,
)
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots


def _stock_state(stock: Column) -> Column:
    bikes, docks = stock[BIKES_COL], stock[DOCKS_COL]
    states = [
        ("served", (bikes > 0) & (docks > 0)),
        ("empty", docks > 0),
        ("full", bikes > 0),
    ]
    return first_match(states)


def empty_and_full_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return each episode of consecutive empty or full readings, with its recovery time if any."""
    next_reading = F.lead(F.struct(POLL_TIME_COL, BIKES_COL, DOCKS_COL)).over(
        slice_window(STATION_COL)
    )
    readings = get_sliced_readings(
        read_lookback_snapshots(spark, data_dir, settings), after=STEP_LOOKBACK
    )
    readings = readings.withColumns(
        {"next": next_reading, "state": _stock_state(F.struct(BIKES_COL, DOCKS_COL))}
    )

    state = F.col("state")
    next_poll_time = F.col("next")[POLL_TIME_COL]
    prev_state = F.when(F.isnotnull("step_minutes"), _stock_state(F.col("prior")))
    next_state = F.when(
        is_valid_step(elapsed(POLL_TIME_COL, next_poll_time, MINUTE)),
        _stock_state(F.col("next")),
    )
    is_episode_start = ~holds(state == prev_state)
    segments = (
        drop_overlap_rows(
            readings.withColumn(
                "run", F.count_if(is_episode_start).over(slice_window(STATION_COL))
            )
        )
        .filter(state.isin("empty", "full"))
        .groupBy(STATION_COL, SLICE_COL, "run", "state")
        .agg(
            F.min(F.when(is_episode_start, F.col(POLL_TIME_COL))).alias("opened_at"),
            F.max(POLL_TIME_COL).alias("last_seen"),
            F.count("*").alias("readings"),
            F.bool_or(~holds(state == next_state)).alias("closes"),
            F.max(F.when(next_state == "served", next_poll_time)).alias("recovered_at"),
        )
    )

    # Episodes contained in one time slice keep their slice key. Only segments of episodes that
    # cross a slice boundary get a null key and are merged in one window partition per station.
    containing_slice = F.when(
        F.isnotnull("opened_at") & F.col("closes"), F.col(SLICE_COL)
    )
    started_at = F.max("opened_at").over(
        Window.partitionBy(STATION_COL, SLICE_COL).orderBy("last_seen")
    )
    return (
        segments.withColumn(SLICE_COL, containing_slice)
        .withColumn("started_at_utc", started_at)
        .groupBy(STATION_COL, SLICE_COL, "started_at_utc", "state")
        .agg(
            F.max("last_seen").alias("last_seen_at_utc"),
            F.sum("readings").alias("readings"),
            F.max("recovered_at").alias("recovered_at_utc"),
        )
        .withColumn(
            "minutes_to_recover", elapsed("started_at_utc", "recovered_at_utc", MINUTE)
        )
        .drop(SLICE_COL)
    )


def station_service_levels(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return the minutes empty, minutes full and service level per station and day.

    The stock at the start of a step is assumed to hold for the whole step.
    """
    prior = F.col("prior")
    is_empty = prior[BIKES_COL] == 0
    is_full = prior[DOCKS_COL] == 0

    def sum_minutes_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("step_minutes")).otherwise(0))

    return (
        get_reading_steps(read_lookback_snapshots(spark, data_dir, settings))
        .groupBy(
            STATION_COL,
            LocalTime(prior[POLL_TIME_COL], settings.time_zone).date.alias(
                "local_date"
            ),
        )
        .agg(
            F.sum("step_minutes").alias("observed_minutes"),
            sum_minutes_where(is_empty).alias("empty_minutes"),
            sum_minutes_where(is_full).alias("full_minutes"),
            (sum_minutes_where(~is_empty & ~is_full) / F.sum("step_minutes")).alias(
                "service_level"
            ),
        )
    )


def chronic_shortage_stations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    places: int = 10,
) -> DataFrame:
    """Return the top `places` stations per zone by number of polls with critically low bikes."""
    station_counts = (
        read_lookback_snapshots(spark, data_dir, settings)
        .filter(is_operating())
        .groupBy(
            lookup_zone(settings.zones).alias(ZONE_COL), STATION_COL, POLL_TIME_COL
        )
        .agg(F.bool_or(LOW_BIKES_COL).alias("is_low"))
        .groupBy(ZONE_COL, STATION_COL)
        .agg(F.count("*").alias("polls"), F.count_if("is_low").alias("low_polls"))
        .filter("low_polls > 0")
    )
    return top_n_per_key(
        station_counts, [ZONE_COL], [F.desc("low_polls"), STATION_COL], places
    ).selectExpr(
        ZONE_COL,
        "place",
        STATION_COL,
        "polls",
        "low_polls",
        "low_polls / polls AS low_share",
    )


def _status_rank(stock: Column) -> Column:
    """Return 1 for empty, 2 for low on bikes, 3 for low on docks and 4 for normal or closed."""
    bikes, docks = stock[BIKES_COL], stock[DOCKS_COL]
    threshold = (bikes + docks) * LOW_PERCENT
    ranks = [
        (1, (bikes == 0) & (docks > 0)),
        (2, bikes * 100 < threshold),
        (3, docks * 100 < threshold),
    ]
    return first_match(ranks, otherwise=4).cast("bigint")


def status_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return poll-to-poll status transition counts and probabilities by period of the day."""
    from_status_window = Window.partitionBy("time_period", "from_rank")
    return (
        get_reading_steps(read_lookback_snapshots(spark, data_dir, settings))
        .groupBy(
            LocalTime(POLL_TIME_COL, settings.time_zone).time_period.alias(
                "time_period"
            ),
            _status_rank(F.col("prior")).alias("from_rank"),
            _status_rank(F.struct(BIKES_COL, DOCKS_COL)).alias("to_rank"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )
