"""Regression checks for consistency within and between the alert and velocity tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import EPOCH
from spokewise.functions.flow import is_valid_step
from spokewise.models.alerts import get_latest_zoned_rows, generate_alerts
from spokewise.models.staging import stage
from spokewise.models.velocity import add_velocity
from spokewise.quality import check_status
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import filter_polled_between, get_time_span
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import load_run_inputs

# The sign check treats velocities within this tolerance as zero.
SIGN_TOLERANCE = 0.001


class Rule(NamedTuple):
    """A data quality rule: the rows to check and the predicate that flags a violation."""

    rows: DataFrame
    is_broken: Column

    def failing_rows(self) -> DataFrame:
        return self.rows.filter(self.is_broken)


def build_rules(alerts: DataFrame, velocities: DataFrame) -> dict[str, Rule]:
    """Build the rules for the given alert and velocity tables, keyed by rule name."""
    alert_type = F.col("alert_type")
    has_no_bikes = F.col(BIKES_COL) == 0
    is_stockout = ((alert_type == "BIKE_SHORTAGE") & has_no_bikes) | (
        (alert_type == "DOCK_OVERFLOW") & (F.col(DOCKS_COL) == 0)
    )
    start_time, end_time = get_time_span(alerts) or (EPOCH, EPOCH)
    source_keys = (
        filter_polled_between(velocities, start_time, end_time)
        .select(STATION_COL, POLL_TIME_COL)
        .distinct()
    )
    source_keys = source_keys.withColumn("has_source", F.lit(True)).hint("merge")
    bikes_change = F.col(BIKES_COL).cast("double") - F.col("prior_bikes_available")
    velocity = F.col(VELOCITY_COL)
    valid_steps = velocities.filter(
        F.isnotnull("prior_bikes_available")
        & velocity.isNotNull()
        & is_valid_step("minutes_since_prior_snapshot")
    )
    return {
        "alerts_have_velocity_source": Rule(
            alerts.join(source_keys, [STATION_COL, POLL_TIME_COL], "left"),
            F.isnull("has_source"),
        ),
        "empty_stations_get_max_priority": Rule(
            alerts.filter(is_stockout), F.col("dispatch_priority_score") < 1
        ),
        "no_duplicate_empty_station_alerts": Rule(
            alerts.filter(alert_type.isin("IMMINENT_EMPTY", "CRITICAL_DRAIN")),
            has_no_bikes,
        ),
        "velocity_sign_consistent": Rule(
            valid_steps, velocity * F.signum(bikes_change) < -SIGN_TOLERANCE
        ),
    }


def run_rule_checks(alerts: DataFrame, velocities: DataFrame) -> DataFrame:
    """Return one row per rule with its checked row count, failure count and status."""
    results = [
        rule.rows.agg(
            F.lit(name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.is_broken).alias("failures"),
        )
        for name, rule in build_rules(alerts, velocities).items()
    ]
    return reduce(DataFrame.unionByName, results).withColumn("status", check_status())


def model_rule_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute alerts and velocities from the landing table and run the rule checks on them."""
    staged = stage(*load_run_inputs(spark, data_dir, settings))
    alerts = checkpoint_rows(generate_alerts(get_latest_zoned_rows(staged, settings)))
    return run_rule_checks(alerts, add_velocity(staged, last_used=STATION_COL))
