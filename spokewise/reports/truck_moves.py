"""Distinguish truck moves from rider trips using stock changes alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import OFF_PEAK, LocalTime
from spokewise.functions.conditions import holds
from spokewise.operators.joins import spread
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL


@dataclass(frozen=True)
class TruckMoveThresholds:
    """Thresholds for classifying a step as a truck move. Its excess change must meet all of them.

    The excess is the part of the change that the station's baseline flow does not explain. The
    baseline comes from its other steps in the same hour and day type (weekday or weekend), so a
    station that drains quickly every morning does not produce false positives.

    Attributes:
        bikes: Minimum number of bikes moved.
        share: Minimum fraction of the station's usable docks.
        per_minute: Minimum rate, in bikes per minute.
        per_rush_minute: Minimum rate during weekday rush hours, when rider demand is high.
    """

    bikes: int = 6
    share: float = 0.3
    per_minute: float = 0.4
    per_rush_minute: float = 0.8


def with_truck_moves(
    readings: DataFrame, time_zone: str, thresholds: TruckMoveThresholds
) -> DataFrame:
    """Add `is_truck_move` to readings that have `prior`, `step_minutes` and `bikes_change`."""
    local_time = LocalTime(f"prior.{POLL_TIME_COL}", time_zone)
    change = F.col("bikes_change")
    minutes = F.col("step_minutes")
    baseline_keys = [STATION_COL, "_is_weekend", "_hour"]
    keyed_df = readings.withColumns(
        {"_is_weekend": local_time.is_weekend, "_hour": local_time.hour}
    )

    def sum_over_group(value: Column) -> Column:
        return F.when(
            F.isnotnull(STATION_COL),
            F.sum(value).over(Window.partitionBy(*baseline_keys)),
        )

    expected_change = F.try_divide(
        (F.col("_change") - change) * minutes, F.col("_span") - minutes
    )
    excess = F.least(F.abs(change), F.abs(change - expected_change))
    is_rush_hour = ~local_time.is_weekend & (local_time.time_period != OFF_PEAK)
    min_rate = F.when(is_rush_hour, thresholds.per_rush_minute).otherwise(
        thresholds.per_minute
    )
    capacity = F.col(BIKES_COL) + F.col(DOCKS_COL)
    min_excess = F.greatest(
        F.lit(thresholds.bikes), capacity * thresholds.share, minutes * min_rate
    )
    totals_df = spread(keyed_df, *baseline_keys).withColumns(
        {"_change": sum_over_group(change), "_span": sum_over_group(minutes)}
    )
    return totals_df.select(
        *readings.columns, holds(excess >= min_excess).alias("is_truck_move")
    )
