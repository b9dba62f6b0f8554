"""Station velocity (rate of stock change) and the metrics and statuses derived from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.functions.clock import MINUTE
from spokewise.functions.conditions import first_match

# Stock changes over longer gaps do not reflect the current rate.
MAX_STEP_MINUTES = 30
# Minutes are truncated, so two readings less than this far apart can still form a valid step.
STEP_LOOKBACK = (MAX_STEP_MINUTES + 1) * MINUTE
MAX_MINUTES_TO_EMPTY = 999.0

# Velocity thresholds in bikes per minute: each drain status applies at or below its threshold.
DRAIN_THRESHOLDS = {"critical_drain": -0.5, "moderate_drain": -0.2, "slow_drain": -0.05}
REFILL_THRESHOLD = 0.05
VELOCITY_STATUSES = ("unknown", *DRAIN_THRESHOLDS, "stable", "refilling")

# Minimum absolute velocity, in bikes per minute, to classify a station as a source or sink.
ROLE_VELOCITY_THRESHOLD = 0.1
STATION_ROLES = ("source", "sink", "neutral")


def is_valid_step(minutes: ColumnOrName) -> Column:
    """Check whether the gap between two readings, in whole minutes, gives a usable rate."""
    return as_column(minutes).between(1, MAX_STEP_MINUTES)


def rate_per_minute(
    count: ColumnOrName, prev_count: ColumnOrName, minutes: ColumnOrName
) -> Column:
    """Return the change in a count per whole minute, or null if the step is invalid."""
    delta = as_column(count).cast("double") - as_column(prev_count)
    return F.when(is_valid_step(minutes), F.try_divide(delta, minutes))


def minutes_to_empty(bikes: ColumnOrName, velocity: ColumnOrName) -> Column:
    """Estimate the minutes until a station is empty. Returns null unless it is draining."""
    bikes = as_column(bikes)
    velocity = as_column(velocity)
    remaining = F.least(F.try_divide(bikes, -velocity), F.lit(MAX_MINUTES_TO_EMPTY))
    return F.when(velocity < 0, F.when(bikes > 0, remaining).otherwise(0.0))


def velocity_status(velocity: ColumnOrName) -> Column:
    velocity = as_column(velocity)
    drain_cases = [
        (status, velocity <= threshold)
        for status, threshold in DRAIN_THRESHOLDS.items()
    ]
    other_cases = [
        ("refilling", velocity >= REFILL_THRESHOLD),
        ("stable", velocity.isNotNull()),
    ]
    return first_match(drain_cases + other_cases, otherwise="unknown")


def station_role(velocity: ColumnOrName) -> Column:
    """Classify a station as a source (net bike outflow), a sink (net inflow) or neutral."""
    velocity = as_column(velocity)
    roles = [
        ("source", velocity <= -ROLE_VELOCITY_THRESHOLD),
        ("sink", velocity >= ROLE_VELOCITY_THRESHOLD),
    ]
    return first_match(roles, otherwise="neutral")
