"""Approximate distinct counts and quantiles over a long history, using fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    SECOND,
    LocalTime,
    elapsed,
    hour_start,
    period_start,
)
from spokewise.models.zoning import zoned_history
from spokewise.schemas import (
    POLL_TIME_COL,
    LAST_REPORTED_COL,
    STATION_COL,
    VELOCITY_COL,
    ZONE_COL,
)
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots

# 2**14 HyperLogLog registers give a standard error of 0.8% on a distinct count.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _percentile_columns(
    column: Column, percentiles: tuple[int, ...], suffix: str = ""
) -> list[Column]:
    estimates = F.percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile:02d}{suffix}")
        for i, percentile in enumerate(percentiles)
    ]


def approx_station_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Estimate the distinct stations observed and renting per hour, per day and overall.

    A single scan builds hourly HyperLogLog sketches, which are merged for daily and overall counts.
    """
    station_hash = F.xxhash64(STATION_COL)
    sketch_inputs = {
        "stations_observed": station_hash,
        "stations_renting": F.when(F.col("is_renting"), station_hash),
    }
    hourly_sketches = (
        read_lookback_snapshots(spark, data_dir, settings)
        .groupBy(LocalTime(POLL_TIME_COL, settings.time_zone).hour_number.alias("hour"))
        .agg(
            *[
                F.hll_sketch_agg(ids, SKETCH_BITS).alias(name)
                for name, ids in sketch_inputs.items()
            ]
        )
    )
    hour_label = F.substring_index(hour_start("hour").cast("string"), ":", 1)
    period_labels = F.array(
        hour_label, F.substring_index(hour_label, " ", 1), F.lit("all")
    )
    period_by_level = F.map_from_arrays(F.lit(["hour", "day", "all"]), period_labels)
    return (
        hourly_sketches.select(
            *sketch_inputs, F.explode(period_by_level).alias("level", "period")
        )
        .groupBy("period", "level")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ]
        )
    )


def approx_report_lag_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Estimate hourly quantiles of the lag between a station's last report and the poll time."""
    lag_seconds = elapsed(LAST_REPORTED_COL, POLL_TIME_COL, SECOND)
    return (
        read_lookback_snapshots(spark, data_dir, settings)
        .filter(F.isnotnull(LAST_REPORTED_COL))
        .groupBy(period_start(POLL_TIME_COL, HOUR).alias("hour_start_utc"))
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.max(lag_seconds).alias("max_lag_seconds"),
            *_percentile_columns(lag_seconds, (50, 90, 99), "_seconds"),
        )
    )


def approx_velocity_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Estimate depletion velocity quantiles per zone and period, to calibrate drain thresholds."""
    return (
        zoned_history(spark, data_dir, settings, last_used="lon")
        .filter(F.isnotnull(VELOCITY_COL))
        .groupBy(ZONE_COL, "time_period")
        .agg(
            F.count("*").alias("velocities"),
            *_percentile_columns(F.col(VELOCITY_COL), (1, 10, 50, 90)),
        )
    )
