"""Time windows with bounded lookback or lookahead, computed over overlapping time slices.

Rows are partitioned into time slices, and those near a boundary are replicated into the adjacent
slice. Each row's window then fits within its own slice, so no task holds a key's full history:

    df = assign_time_slices(df, [key], before=HOUR)
    df = df.withColumn("last_hour", sum_between("change", key, -HOUR, ZERO_OFFSET))
    df = drop_overlap_rows(df)

Spark recomputes a sliding frame for every row, which is quadratic for a key with dense rows. This
module uses only expanding frames, so each row is aggregated once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.functions.clock import (
    HOUR,
    ONE_DAY,
    SECOND,
    to_micros,
    period_number,
    shift_timestamp,
)
from spokewise.operators.joins import spread
from spokewise.schemas import POLL_TIME_COL

SLICE_COL = "_slice"
ZERO_OFFSET = timedelta(0)
_TIME_MICROS_COL = "_at_micros"

# Minimum ratio of slice length to overlap, which bounds the fraction of replicated rows.
_SLICE_TO_OVERLAP_RATIO = 8

# "The same time a day earlier" is from 24 h 15 min to 23 h 45 min back, in whole seconds.
DAY_EARLIER_SECONDS = (87_300, 85_500)
_TIME_OF_DAY_BAND_WIDTH = 3 * HOUR


def assign_time_slices(
    df: DataFrame,
    keys: Sequence[str],
    before: timedelta = ZERO_OFFSET,
    after: timedelta = ZERO_OFFSET,
) -> DataFrame:
    """Assign each row to its time slice and replicate it into slices whose windows may need it."""
    slice_length = max(ONE_DAY, _SLICE_TO_OVERLAP_RATIO * (before + after))
    slice_ids = F.sequence(
        *[
            period_number(shift_timestamp(POLL_TIME_COL, offset), slice_length)
            for offset in (-after, before)
        ]
    )
    sliced = spread(df.withColumn(SLICE_COL, F.explode(slice_ids)), *keys, SLICE_COL)
    return sliced.withColumns(
        {
            _TIME_MICROS_COL: F.unix_micros(POLL_TIME_COL),
            "_own_slice": period_number(POLL_TIME_COL, slice_length),
        }
    )


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop replicated rows. The slice column is kept, so grouping by it needs no extra shuffle."""
    return df.filter(F.col(SLICE_COL) == F.col("_own_slice")).drop(
        "_own_slice", _TIME_MICROS_COL
    )


def slice_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by the keys and time slice, ordered by time."""
    return Window.partitionBy(*keys, SLICE_COL).orderBy(_TIME_MICROS_COL)


def window_up_to(key: str, offset: timedelta) -> WindowSpec:
    """Return an expanding window per key and slice that ends `offset` after the current row."""
    return slice_window(key).rangeBetween(Window.unboundedPreceding, to_micros(offset))


def sum_between(
    value: ColumnOrName, key: str, start: timedelta, end: timedelta
) -> Column:
    """Sum an integer column per key over (start, end] relative to the current row; 0 if empty."""
    sum_to_start, sum_to_end = (
        F.sum(value).over(window_up_to(key, offset)) for offset in (start, end)
    )
    return F.coalesce(sum_to_end, F.lit(0)) - F.coalesce(sum_to_start, F.lit(0))


def any_between(
    condition: Column, key: str, start: timedelta, end: timedelta
) -> Column:
    """Check if any of the key's rows in (start, end] from the current row meets the condition."""
    last_match_time = F.max(F.when(condition, F.col(_TIME_MICROS_COL))).over(
        window_up_to(key, end)
    )
    return (last_match_time > F.col(_TIME_MICROS_COL) + to_micros(start)).eqNullSafe(
        True
    )


def _assign_time_of_day_bands(df: DataFrame, margin: timedelta) -> DataFrame:
    """Add each row's time-of-day `_band`, replicating the row into other bands within `margin`."""
    band_ids = F.sequence(
        *[
            period_number(
                shift_timestamp(POLL_TIME_COL, offset), _TIME_OF_DAY_BAND_WIDTH
            )
            for offset in (-margin, margin)
        ]
    )
    return df.withColumn("_band", F.explode(band_ids)).withColumns(
        {
            "_is_own_band": F.col("_band")
            == period_number(POLL_TIME_COL, _TIME_OF_DAY_BAND_WIDTH),
            "_band": F.pmod("_band", F.lit(ONE_DAY // _TIME_OF_DAY_BAND_WIDTH)),
        }
    )


def with_day_earlier(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `day_earlier`: the poll time and `columns` of the key's latest row about a day before.

    It is null if no row falls in that 30-minute window. Expects one row per key and poll. A one-day
    lookback requires long slices, so they are further partitioned by time of day.
    """
    max_lag_seconds, min_lag_seconds = DAY_EARLIER_SECONDS
    lookback = (max_lag_seconds + 1) * SECOND
    keys = [*keys, "_band"]
    poll_second = period_number(POLL_TIME_COL, SECOND)
    time_window = Window.partitionBy(*keys, SLICE_COL).orderBy(poll_second)
    lagged_window = time_window.rangeBetween(
        Window.unboundedPreceding, -min_lag_seconds
    )
    is_within_max_lag = (
        poll_second - period_number(f"day_earlier.{POLL_TIME_COL}", SECOND)
        <= max_lag_seconds
    )
    matched = (
        assign_time_slices(
            _assign_time_of_day_bands(df, lookback - ONE_DAY), keys, before=lookback
        )
        .withColumn(
            "day_earlier", F.max(F.struct(POLL_TIME_COL, *columns)).over(lagged_window)
        )
        .withColumn("day_earlier", F.when(is_within_max_lag, F.col("day_earlier")))
    )
    return (
        drop_overlap_rows(matched)
        .filter("_is_own_band")
        .drop(SLICE_COL, "_band", "_is_own_band")
    )
