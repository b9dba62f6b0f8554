"""Infer rebalancing visits from the feed, whether each was needed and how long its effect lasted."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    MINUTE,
    ONE_DAY,
    LocalTime,
    elapsed,
    shift_timestamp,
)
from spokewise.functions.conditions import holds
from spokewise.functions.flow import STEP_LOOKBACK
from spokewise.functions.stock import is_low_stock
from spokewise.operators.timeline import SLICE_COL, drop_overlap_rows, slice_window
from spokewise.reports.readings import get_sliced_readings
from spokewise.reports.truck_moves import TruckMoveThresholds, with_truck_moves
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots

# A visit is considered effective if the station does not become critical again within this window.
FOLLOW_UP_WINDOW = 2 * HOUR
# Ridership is negligible within these margins before closing and after opening.
_BEFORE_CLOSING = 30 * MINUTE
_AFTER_OPENING = HOUR
# Overnight readings further apart than this belong to different nights.
_MAX_OVERNIGHT_GAP = ONE_DAY / 2


def _shift_time(time_of_day: time, offset: timedelta) -> time:
    return (datetime.combine(date(2000, 1, 1), time_of_day) + offset).time()


def _is_overnight_gap(settings: Settings) -> Column:
    """Return whether the gap since the previous reading is overnight and at least `STEP_LOOKBACK`."""
    prior_time = F.col(f"prior.{POLL_TIME_COL}")
    night_start = _shift_time(settings.closes_at, -_BEFORE_CLOSING)
    night_end = _shift_time(settings.opens_at, _AFTER_OPENING)
    return holds(
        LocalTime(prior_time, settings.time_zone).is_within(
            night_start, settings.opens_at
        )
        & LocalTime(POLL_TIME_COL, settings.time_zone).is_within(
            settings.closes_at, night_end
        )
        & F.col(POLL_TIME_COL).between(
            shift_timestamp(prior_time, STEP_LOOKBACK),
            shift_timestamp(prior_time, _MAX_OVERNIGHT_GAP),
        )
    )


def rebalancing_visits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    rule: TruckMoveThresholds = TruckMoveThresholds(),
) -> DataFrame:
    """Return one row per daytime or overnight stock change attributed to a truck visit.

    Daytime visits are detected with the thresholds in `rule`. No rentals occur while the system is
    closed, so any overnight change of at least `rule.bikes` is a visit. `was_needed` is true if the
    station was low on bikes before a drop-off, or on docks before a pickup.
    `minutes_until_critical` is the time until it was next low on either: 0 if it was low right
    after the visit, and null if no shortage was observed within the follow-up window.
    """
    is_low_on_bikes = is_low_stock(BIKES_COL)
    is_low_on_docks = is_low_stock(DOCKS_COL)
    critical_at = F.when(is_low_on_bikes | is_low_on_docks, F.col(POLL_TIME_COL))
    descending_window = Window.partitionBy(STATION_COL, SLICE_COL).orderBy(
        F.desc(POLL_TIME_COL)
    )
    snapshots = read_lookback_snapshots(spark, data_dir, settings)
    readings = get_sliced_readings(
        snapshots, _MAX_OVERNIGHT_GAP, FOLLOW_UP_WINDOW
    ).withColumns(
        {
            "lacked_bikes": F.lag(is_low_on_bikes).over(slice_window(STATION_COL)),
            "lacked_docks": F.lag(is_low_on_docks).over(slice_window(STATION_COL)),
            "critical_at": F.min(critical_at).over(descending_window),
            "is_overnight": _is_overnight_gap(settings),
        }
    )
    bike_delta = F.col(BIKES_COL) - F.col(f"prior.{BIKES_COL}")
    was_needed = F.when(bike_delta > 0, F.col("lacked_bikes")).otherwise(
        F.col("lacked_docks")
    )
    next_critical_at = F.when(
        F.col("critical_at") <= shift_timestamp(POLL_TIME_COL, FOLLOW_UP_WINDOW),
        F.col("critical_at"),
    )
    return (
        with_truck_moves(drop_overlap_rows(readings), settings.time_zone, rule)
        .filter(
            F.col("is_truck_move")
            | F.col("is_overnight") & (F.abs(bike_delta) >= rule.bikes)
        )
        .select(
            STATION_COL,
            POLL_TIME_COL,
            "is_overnight",
            F.when(bike_delta > 0, "drop_off").otherwise("pickup").alias("action"),
            F.abs(bike_delta).alias("bikes_moved"),
            BIKES_COL,
            was_needed.alias("was_needed"),
            elapsed(POLL_TIME_COL, next_critical_at, MINUTE).alias(
                "minutes_until_critical"
            ),
        )
    )
