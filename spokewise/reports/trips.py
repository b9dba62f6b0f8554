"""Trip reports: reconciliation of stock changes with the rental log, and zone-to-zone flows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    ONE_DAY,
    SECOND,
    LocalTime,
    elapsed,
    period_number,
)
from spokewise.functions.geo import has_valid_position, lookup_zone
from spokewise.operators.joins import broadcast_if_small
from spokewise.reports.readings import get_reading_steps
from spokewise.schemas import POLL_TIME_COL, STATION_COL
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.polls import get_latest_poll_time
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import (
    TRIPS,
    read_lookback_snapshots,
    read_table,
    read_trips,
)

UNKNOWN_ZONE = "unknown"

_TRIP_START_COLUMNS = ("start_station_id", "started_at_utc")
_TRIP_END_COLUMNS = ("end_station_id", "ended_at_utc")


def join_steps_with_trips(snapshots: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each step, from `since` to its poll time, with `bikes_change`, `rentals` and `returns`.

    The join key is station and hour, which limits skew from stations with very many trips.
    """
    step_keys = [STATION_COL, POLL_TIME_COL]
    steps = get_reading_steps(snapshots).select(
        *step_keys, F.col(f"prior.{POLL_TIME_COL}").alias("since"), "bikes_change"
    )
    hour_buckets = F.sequence(
        period_number("since", HOUR), period_number(POLL_TIME_COL, HOUR)
    )
    trip_events = F.stack(
        F.lit(2), F.lit(True), *_TRIP_START_COLUMNS, F.lit(False), *_TRIP_END_COLUMNS
    )
    trip_counts = (
        trips.select(trip_events.alias("is_rental", STATION_COL, "time"))
        .withColumn("hour", period_number("time", HOUR))
        .join(steps.withColumn("hour", F.explode(hour_buckets)), [STATION_COL, "hour"])
        .filter(
            (F.col("time") > F.col("since")) & (F.col("time") <= F.col(POLL_TIME_COL))
        )
        .groupBy(*step_keys)
        .agg(
            F.count_if("is_rental").alias("rentals"),
            F.expr("count_if(NOT is_rental) AS returns"),
        )
    )
    return steps.join(trip_counts, step_keys, "left").fillna(0, ["rentals", "returns"])


def stock_trip_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Reconcile stock changes with trips per station and day.

    Bikes added or removed without a trip indicate a truck move or a fault.
    """
    snapshots = read_lookback_snapshots(spark, data_dir, settings)
    trips = read_table(spark, data_dir, TRIPS)
    discrepancy = F.col("bikes_change") + F.col("rentals") - F.col("returns")
    return (
        join_steps_with_trips(snapshots, trips)
        .groupBy(
            STATION_COL, LocalTime("since", settings.time_zone).date.alias("local_date")
        )
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(discrepancy != 0).alias("unbalanced_steps"),
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("rentals", "returns", "bikes_change")
            ],
            F.sum(F.greatest(discrepancy, F.lit(0))).alias("bikes_added"),
            F.sum(F.greatest(-discrepancy, F.lit(0))).alias("bikes_removed"),
        )
    )


def get_station_zone_intervals(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return each station's `zone` history as validity intervals [`since`, `until`)."""
    df = (
        snapshots.filter(has_valid_position())
        .groupBy(STATION_COL, POLL_TIME_COL, "lat")
        .agg(F.min("lon").alias("lon"))
        .select(
            STATION_COL, POLL_TIME_COL, "lat", lookup_zone(settings.zones).alias("zone")
        )
    )
    daily_window = Window.partitionBy(
        STATION_COL, period_number(POLL_TIME_COL, ONE_DAY)
    ).orderBy(POLL_TIME_COL, "lat")
    station_window = Window.partitionBy(STATION_COL).orderBy(POLL_TIME_COL)
    # Drop duplicate polls and unchanged zones within each day first, so the full-history window
    # processes only each day's first row and zone changes.
    for col_name, window in (
        (POLL_TIME_COL, daily_window),
        ("zone", daily_window),
        ("zone", station_window),
    ):
        df = df.withColumn("before", F.lag(col_name).over(window))
        df = df.filter(~F.equal_null(col_name, "before"))
    until = F.lead(POLL_TIME_COL).over(station_window)
    return df.select(
        STATION_COL, "zone", F.col(POLL_TIME_COL).alias("since"), until.alias("until")
    )


def _with_zones(trips: DataFrame, zone_intervals: DataFrame) -> DataFrame:
    """Add `from_zone` and `to_zone` with point-in-time joins keyed on station and day."""
    last_day = period_number(
        F.lit(
            get_latest_poll_time(
                zone_intervals.withColumnRenamed("since", POLL_TIME_COL)
            )
        ),
        ONE_DAY,
    )

    def get_day_bucket(time_col: str) -> Column:
        return F.least(period_number(time_col, ONE_DAY), last_day)

    day_buckets = F.explode(
        F.sequence(get_day_bucket("since"), get_day_bucket("until"))
    )
    daily_intervals = broadcast_if_small(zone_intervals.withColumn("day", day_buckets))
    for zone_col, (station_col, time_col) in (
        ("from_zone", _TRIP_START_COLUMNS),
        ("to_zone", _TRIP_END_COLUMNS),
    ):
        keys_match = (F.col(STATION_COL) == F.col(station_col)) & (
            F.col("day") == get_day_bucket(time_col)
        )
        is_in_interval = F.expr(
            f"since <= {time_col} AND (until IS NULL OR {time_col} < until)"
        )
        zone = F.coalesce("zone", F.lit(UNKNOWN_ZONE)).alias(zone_col)
        trips = trips.join(daily_intervals, keys_match & is_in_interval, "left").select(
            *trips.columns, zone
        )
    return trips


def zone_trip_flows(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return the trip count, median duration and net flow per zone pair, day and time period.

    Each trip endpoint is assigned its station's last known zone at that time. Trips with a null
    station or timestamp, or that end before they start, are excluded.
    """
    trips = (
        read_trips(spark, data_dir, settings)
        .select(*_TRIP_START_COLUMNS, *_TRIP_END_COLUMNS)
        .dropna()
    )
    zone_intervals = checkpoint_rows(
        get_station_zone_intervals(
            read_lookback_snapshots(spark, data_dir, settings), settings
        )
    )
    local_time = LocalTime("started_at_utc", settings.time_zone)
    period_cols = ["local_date", "time_period"]
    zone_cols = ["from_zone", "to_zone"]
    zone_pair_total = F.sum("trip_count").over(
        Window.partitionBy(*period_cols, F.sort_array(F.array(*zone_cols)))
    )
    net_trips = F.when(F.equal_null(*zone_cols), 0).otherwise(
        2 * F.col("trip_count") - zone_pair_total
    )
    return (
        _with_zones(trips.filter("started_at_utc <= ended_at_utc"), zone_intervals)
        .withColumns(
            {"local_date": local_time.date, "time_period": local_time.time_period}
        )
        # Pre-aggregate so the exact median processes each distinct duration once, not every trip.
        .groupBy(
            *period_cols,
            *zone_cols,
            elapsed("started_at_utc", "ended_at_utc", SECOND).alias("seconds"),
        )
        .count()
        .groupBy(*period_cols, *zone_cols)
        .agg(
            F.sum("count").alias("trip_count"),
            F.percentile("seconds", 0.5, F.col("count")).alias("median_seconds"),
        )
        .withColumn("net_trips", net_trips)
    )
