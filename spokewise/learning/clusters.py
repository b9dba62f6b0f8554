"""K-means clustering of stations by location and by daily usage profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import typed_literal
from spokewise.functions.clock import LocalTime
from spokewise.functions.geo import has_valid_position
from spokewise.operators.kmeans import (
    compute_cluster_means,
    nearest_centre_index,
    squared_distances,
)
from spokewise.operators.running import with_offset
from spokewise.reports.readings import readings
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL
from spokewise.settings import DEFAULT_SETTINGS, FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import read_lookback_snapshots

ZONE_FIT_ITERATIONS = 10
# Squared distances (in degrees) within this tolerance of each other are treated as tied.
ZONE_FIT_TOLERANCE = 1e-12

PROFILE_HOURS = range(5, 24)
NUM_USAGE_CLUSTERS = 4


def fitted_zone_centres(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Refit the zone centres to station positions and assign each station to the nearest one."""
    latest_position = F.min(
        F.struct(-F.unix_micros(POLL_TIME_COL), "lat", "lon")
    ).alias("newest")
    positions_df = checkpoint_rows(
        read_lookback_snapshots(spark, data_dir, settings)
        .filter(has_valid_position())
        .groupBy(STATION_COL, "lat", "lon")
        .agg(F.max(POLL_TIME_COL).alias(POLL_TIME_COL))
        .groupBy(STATION_COL)
        .agg(latest_position)
        .select(STATION_COL, "newest.lat", "newest.lon")
        .withColumn("vector", F.array("lat", "lon"))
    )
    centres = [list(zone.midpoint) for zone in settings.zones]
    for _ in range(ZONE_FIT_ITERATIONS):
        assignment = nearest_centre_index(centres, ZONE_FIT_TOLERANCE)
        means = compute_cluster_means(positions_df, assignment)
        prev_centres, centres = centres, [
            means.get(n, centre) for n, centre in enumerate(centres, 1)
        ]
        if centres == prev_centres:
            break
    centre = F.element_at(
        typed_literal(centres, "array<array<double>>"), F.col("centre_no").cast("int")
    )
    return positions_df.select(
        STATION_COL, "lat", "lon", assignment.alias("centre_no")
    ).withColumns({"centre_lat": centre[0], "centre_lon": centre[1]})


def build_usage_profiles(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each station's mean fill ratio per service hour as `vector`, if no hour is missing."""
    fill_ratio = F.try_divide(BIKES_COL, F.col(BIKES_COL) + F.col(DOCKS_COL))
    return (
        readings(snapshots)
        .groupBy(
            STATION_COL, LocalTime(POLL_TIME_COL, settings.time_zone).hour.alias("hour")
        )
        .agg(F.avg(fill_ratio).alias("fill"))
        .filter(
            F.col("hour").between(PROFILE_HOURS[0], PROFILE_HOURS[-1])
            & F.isnotnull("fill")
        )
        .groupBy(STATION_COL)
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "fill")))["fill"].alias(
                "vector"
            )
        )
        .filter(F.array_size("vector") == len(PROFILE_HOURS))
    )


def fit_clusters(profiles: DataFrame, num_clusters: int = NUM_USAGE_CLUSTERS) -> Column:
    """Run k-means on the profiles and return an expression for each row's cluster number.

    Centres are initialised from equal-sized groups ordered by mean fill ratio, so no random seed is
    needed and the fit can only improve on that grouping. Iteration stops when no assignment
    changes. An empty cluster is reinitialised at the profile farthest from its nearest centre.
    """
    num_stations = profiles.count()
    if not num_stations:
        return F.lit(1).cast("bigint")
    total_fill = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)
    ranked_df = with_offset(profiles, "place", F.lit(1), [], [total_fill, STATION_COL])
    centres = list(
        compute_cluster_means(
            ranked_df, F.expr(f"place * {num_clusters} DIV {num_stations}")
        ).values()
    )
    while True:
        assignment = nearest_centre_index(centres)
        means = compute_cluster_means(profiles, assignment)
        if len(means) < num_clusters:
            active_centres = [centres[cluster_no - 1] for cluster_no in means]
            distance_and_vector = F.struct(
                F.array_min(squared_distances(active_centres)), "vector"
            )
            distance, farthest_profile = profiles.agg(
                F.max(distance_and_vector)
            ).first()[0]
            if distance == 0:
                return assignment
            centres = [*active_centres, farthest_profile]
            continue
        centres = list(means.values())
        if profiles.filter(nearest_centre_index(centres) != assignment).isEmpty():
            return assignment


def station_usage_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return each station's daily fill profile and its assignment to one of four usage clusters."""
    profiles = checkpoint_rows(
        build_usage_profiles(
            read_lookback_snapshots(spark, data_dir, settings), settings
        )
    )
    return profiles.select(
        STATION_COL,
        F.col("vector").alias("profile"),
        fit_clusters(profiles).alias("cluster_no"),
    )
