"""Readings and steps: the cleaned time series used by the station reports and predictors.

A reading is the stock of an operating station at one poll. A step is the interval between two
consecutive readings that are 1 to 30 whole minutes apart.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import MINUTE, elapsed
from spokewise.functions.flow import STEP_LOOKBACK, is_valid_step
from spokewise.functions.stock import has_valid_counts, is_operating
from spokewise.operators.timeline import (
    ZERO_OFFSET,
    assign_time_slices,
    drop_overlap_rows,
    slice_window,
)
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL


def readings(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one reading per station and poll, keeping the fewest bikes, then docks.

    Partial aggregation runs before the shuffle, so a station with many rows per poll does not
    cause data skew.
    """
    # Pack both counts into one exact decimal to use hash aggregation. A struct would need two sorts.
    radix = F.lit(Decimal(2**63))
    min_packed = F.min(F.col(BIKES_COL).cast("decimal(19)") * radix + F.col(DOCKS_COL))
    docks = (min_packed - F.min(BIKES_COL).cast("decimal(19)") * radix).cast("bigint")
    return (
        snapshots.filter(is_operating() & has_valid_counts())
        .groupBy(POLL_TIME_COL, STATION_COL)
        .agg(F.min(BIKES_COL).alias(BIKES_COL), docks.alias(DOCKS_COL))
        .select(STATION_COL, POLL_TIME_COL, BIKES_COL, DOCKS_COL)
    )


def get_sliced_readings(
    snapshots: DataFrame,
    before: timedelta = ZERO_OFFSET,
    after: timedelta = ZERO_OFFSET,
) -> DataFrame:
    """Return time-sliced readings with their `prior` reading, `step_minutes` and `bikes_change`.

    The last two are null unless the reading ends a valid step. `before` and `after` set how far
    window frames may look back and ahead. Call `drop_overlap_rows` after applying window functions.
    """
    prior = F.lag(F.struct(POLL_TIME_COL, BIKES_COL, DOCKS_COL)).over(
        slice_window(STATION_COL)
    )
    elapsed_minutes = elapsed(f"prior.{POLL_TIME_COL}", POLL_TIME_COL, MINUTE)
    return (
        assign_time_slices(
            readings(snapshots), [STATION_COL], before + STEP_LOOKBACK, after
        )
        .withColumn("prior", prior)
        .withColumns(
            {
                "step_minutes": F.when(is_valid_step(elapsed_minutes), elapsed_minutes),
                "bikes_change": F.when(
                    is_valid_step(elapsed_minutes),
                    F.col(BIKES_COL) - F.col(f"prior.{BIKES_COL}"),
                ),
            }
        )
    )


def get_reading_steps(snapshots: DataFrame) -> DataFrame:
    """Return readings that end a valid step, with `prior`, `step_minutes` and `bikes_change`."""
    return drop_overlap_rows(get_sliced_readings(snapshots)).filter(
        F.isnotnull("step_minutes")
    )
