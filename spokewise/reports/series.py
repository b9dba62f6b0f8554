"""Per-station time series: resampling, smoothing and day-over-day comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed,
    to_micros,
    period_number,
    shift_timestamp,
)
from spokewise.functions.flow import MAX_MINUTES_TO_EMPTY
from spokewise.operators.timeline import (
    ZERO_OFFSET,
    assign_time_slices,
    drop_overlap_rows,
    sum_between,
    slice_window,
    with_day_earlier,
)
from spokewise.reports.readings import readings, get_sliced_readings
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    STATION_COL,
)
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots, get_run_time

RESAMPLE_INTERVAL = 15 * MINUTE
# Forward-fill a reading for at most this long; after that the series has a gap.
FORWARD_FILL_LIMIT = 30 * MINUTE
SMOOTHING_WINDOW = HOUR


def station_day_ago_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compare each reading with the station's stock 24 hours earlier, where available."""
    day_earlier = F.col("day_earlier")
    station_readings = readings(read_lookback_snapshots(spark, data_dir, settings))
    return with_day_earlier(
        station_readings, [STATION_COL], [BIKES_COL, DOCKS_COL]
    ).select(
        STATION_COL,
        POLL_TIME_COL,
        BIKES_COL,
        day_earlier[POLL_TIME_COL].alias("matched_at_utc"),
        day_earlier[BIKES_COL].alias("bikes_24h_ago"),
        day_earlier[DOCKS_COL].alias("docks_24h_ago"),
        (F.col(BIKES_COL) - day_earlier[BIKES_COL]).alias("bikes_delta_24h"),
    )


def quarter_hour_series(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Resample each station's stock to 15-minute slots by forward fill, leaving outages as gaps."""
    run_time = F.lit(get_run_time(spark, data_dir, settings))
    next_poll_time = F.lead(POLL_TIME_COL).over(slice_window(STATION_COL))
    valid_until = F.least(
        shift_timestamp(POLL_TIME_COL, FORWARD_FILL_LIMIT),
        shift_timestamp(next_poll_time, -MICROSECOND),
        run_time,
    )
    station_readings = readings(read_lookback_snapshots(spark, data_dir, settings))
    slot_ranges = assign_time_slices(
        station_readings, [STATION_COL], after=FORWARD_FILL_LIMIT
    ).withColumns(
        {
            "first_slot": period_number(
                shift_timestamp(POLL_TIME_COL, -MICROSECOND), RESAMPLE_INTERVAL
            )
            + 1,
            "last_slot": period_number(valid_until, RESAMPLE_INTERVAL),
        }
    )
    slot_time = F.timestamp_micros(F.col("slot") * to_micros(RESAMPLE_INTERVAL))
    age_seconds = elapsed(POLL_TIME_COL, slot_time, SECOND)
    return (
        drop_overlap_rows(slot_ranges)
        .filter("first_slot <= last_slot")
        .withColumn("slot", F.explode(F.sequence("first_slot", "last_slot")))
        .select(
            STATION_COL,
            slot_time.alias("slot_utc"),
            POLL_TIME_COL,
            BIKES_COL,
            DOCKS_COL,
            age_seconds.alias("age_seconds"),
        )
    )


def smoothed_velocity(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Compute velocity and minutes to empty over the trailing hour to reduce single-step noise."""
    window_args = (STATION_COL, -SMOOTHING_WINDOW, ZERO_OFFSET)
    rolling_sums = get_sliced_readings(
        read_lookback_snapshots(spark, data_dir, settings), before=SMOOTHING_WINDOW
    ).withColumns(
        {
            "steps_used": sum_between(
                F.isnotnull("step_minutes").cast("int"), *window_args
            ),
            "change": sum_between("bikes_change", *window_args),
            "minutes": sum_between("step_minutes", *window_args),
        }
    )
    net_change = F.col("change")
    total_minutes = F.col("minutes")
    minutes_to_empty = F.least(
        F.try_divide(F.col(BIKES_COL) * total_minutes, -net_change),
        F.lit(MAX_MINUTES_TO_EMPTY),
    )
    return drop_overlap_rows(rolling_sums).select(
        STATION_COL,
        POLL_TIME_COL,
        BIKES_COL,
        "steps_used",
        F.try_divide(net_change, total_minutes).alias("velocity_per_min"),
        F.when(net_change < 0, minutes_to_empty).alias(MINUTES_TO_EMPTY_COL),
    )
