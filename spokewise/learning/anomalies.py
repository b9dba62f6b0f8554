"""Detect anomalous stock changes relative to each station's historical baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.conditions import holds
from spokewise.functions.flow import STEP_LOOKBACK
from spokewise.learning.predictors import training_cutoff
from spokewise.reports.readings import get_reading_steps
from spokewise.schemas import POLL_TIME_COL, STATION_COL
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.polls import filter_polled_between
from spokewise.sources.tables import read_lookback_snapshots

ANOMALY_SCORE_THRESHOLD = 3
# Minimum standard deviation in bikes, so small changes at low-activity stations are not flagged.
MIN_SPREAD = 1.0


def station_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Score the last day's stock changes against station baselines to detect truck visits and faults.

    The score is a z-score, and is null for stations with fewer than two baseline steps.
    """
    snapshots = read_lookback_snapshots(spark, data_dir, settings)
    cutoff = training_cutoff(spark, data_dir, settings)
    baselines = (
        get_reading_steps(filter_polled_between(snapshots, None, cutoff))
        .groupBy(STATION_COL)
        .agg(
            F.count("*").alias("baseline_steps"),
            F.avg("bikes_change").alias("usual"),
            F.greatest(F.stddev_samp("bikes_change"), F.lit(MIN_SPREAD)).alias(
                "spread"
            ),
        )
    )
    z_score = F.expr("if(baseline_steps >= 2, (bikes_change - usual) / spread, NULL)")
    return (
        get_reading_steps(
            filter_polled_between(snapshots, cutoff - STEP_LOOKBACK, None)
        )
        .filter(F.col(POLL_TIME_COL) > F.lit(cutoff))
        .join(baselines, STATION_COL, "left")
        .select(
            STATION_COL,
            POLL_TIME_COL,
            "bikes_change",
            F.coalesce("baseline_steps", F.lit(0)).alias("baseline_steps"),
            z_score.alias("score"),
            holds(F.abs(F.round(z_score, 6)) > ANOMALY_SCORE_THRESHOLD).alias(
                "is_anomaly"
            ),
        )
    )
