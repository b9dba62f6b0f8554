"""Alert tuning reports: a threshold sweep and a backtest of imminent-empty warnings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import MINUTE, LocalTime
from spokewise.functions.conditions import first_match
from spokewise.functions.stock import is_low_stock
from spokewise.models.alerts import MINUTES_TO_EMPTY_THRESHOLDS
from spokewise.operators.timeline import ZERO_OFFSET, any_between, drop_overlap_rows
from spokewise.reports.readings import readings, get_sliced_readings
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots

CANDIDATE_PERCENTS = (5, 10, 15, 20, 25)
FOLLOW_UP_WINDOW = 30 * MINUTE


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    percents: Sequence[int] = CANDIDATE_PERCENTS,
) -> DataFrame:
    """Count the daily shortage and overflow alerts each candidate threshold would have raised."""

    def count_alerts(percent: int) -> Column:
        has_low_bikes = is_low_stock(BIKES_COL, percent)
        has_low_docks = is_low_stock(DOCKS_COL, percent)
        return F.struct(
            F.lit(percent).cast("bigint").alias("threshold_percent"),
            F.count_if(has_low_bikes).alias("bike_alerts"),
            F.count_if(has_low_docks).alias("dock_alerts"),
            F.count_if(has_low_bikes | has_low_docks).alias("alerts"),
        )

    def get_poll_level_value(col_name: str) -> Column:
        return F.when(F.isnotnull(POLL_TIME_COL), F.col(col_name))

    # Count all thresholds per poll and per station in one pass, then explode only the aggregates.
    return (
        readings(read_lookback_snapshots(spark, data_dir, settings))
        .withColumn("local_date", LocalTime(POLL_TIME_COL, settings.time_zone).date)
        .groupingSets(
            [["local_date", POLL_TIME_COL], ["local_date", STATION_COL]],
            "local_date",
            POLL_TIME_COL,
            STATION_COL,
        )
        .agg(
            F.count("*").alias("readings"),
            F.array(*map(count_alerts, percents)).alias("sweep"),
        )
        .select("*", F.inline("sweep"))
        .groupBy("threshold_percent", "local_date")
        .agg(
            *[
                F.sum(get_poll_level_value(name)).alias(name)
                for name in ("readings", "bike_alerts", "dock_alerts")
            ],
            F.count_if(F.isnull(POLL_TIME_COL) & (F.col("alerts") > 0)).alias(
                "alerted_stations"
            ),
            F.max(get_poll_level_value("alerts")).alias("peak_alerts"),
        )
    )


def imminent_empty_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Measure how often a station ran empty after each warning level, including no warning."""
    outcome_cols = {
        "is_seen_again": any_between(
            F.lit(True), STATION_COL, ZERO_OFFSET, FOLLOW_UP_WINDOW
        ),
        "runs_empty": any_between(
            F.col(BIKES_COL) == 0, STATION_COL, ZERO_OFFSET, FOLLOW_UP_WINDOW
        ),
    }
    sliced_readings = get_sliced_readings(
        read_lookback_snapshots(spark, data_dir, settings), after=FOLLOW_UP_WINDOW
    )
    labeled_readings = drop_overlap_rows(
        sliced_readings.withColumns(outcome_cols)
    ).filter(
        F.isnotnull("step_minutes") & (F.col(BIKES_COL) > 0) & F.col("is_seen_again")
    )
    bike_minutes = F.col(BIKES_COL) * F.col("step_minutes")
    bikes_lost = -F.col("bikes_change")
    warning_cases = [
        (level, bike_minutes <= bikes_lost * threshold)
        for level, threshold in MINUTES_TO_EMPTY_THRESHOLDS.items()
    ]
    return (
        labeled_readings.groupBy(
            first_match(warning_cases, otherwise="none").alias("warning")
        )
        .agg(F.count("*").alias("cases"), F.count_if("runs_empty").alias("emptied"))
        .withColumn("empty_rate", F.col("emptied") / F.col("cases"))
    )
