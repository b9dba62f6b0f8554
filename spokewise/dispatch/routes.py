"""Truck routing: group each zone's alerted stations into short tours and assign them to trucks.

Each zone's stops are sorted along a space-filling curve and partitioned into districts of bounded
size, which are planned in parallel. Pickups precede drop-offs, and any demand not covered by
pickups within range is loaded at the depot. The most urgent tours are scheduled first.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.dispatch.tours import TourLimits, build_tours
from spokewise.functions.conditions import holds
from spokewise.functions.geo import (
    AXES,
    distance_m,
    cartesian_point,
    has_valid_position,
)
from spokewise.functions.stock import LOW_SHARE
from spokewise.models.alerts import severity_level
from spokewise.operators.running import with_offset
from spokewise.plans.marts import get_current_marts
from spokewise.schemas import BIKES_COL, DOCKS_COL, STATION_COL, VELOCITY_COL, ZONE_COL
from spokewise.session import add_package_to_worker_path
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.scratch import checkpoint_rows

# Drop-offs include the bikes a draining station is expected to lose before the truck arrives.
LEAD_MINUTES = 15
MAX_STOPS_PER_DISTRICT = 1_000
_Z_ORDER_BITS = 20

_SCORE = "dispatch_priority_score"
_ALERT_COLUMNS = ("alert_type", "alert_severity", _SCORE)
_TOUR_KEY = [ZONE_COL, "district", "tour"]


def _build_stops(alerts: DataFrame) -> DataFrame:
    """Build one stop per alerted station from its highest-priority alert.

    `wanted` is the number of bikes to move to leave the station half full. `least` is the minimum
    pickup that raises its share of free docks to twice the alert threshold.
    """
    alert = F.struct(
        _SCORE,
        "alert_type",
        "alert_severity",
        BIKES_COL,
        DOCKS_COL,
        VELOCITY_COL,
        "lat",
        "lon",
    )
    bikes = F.greatest(BIKES_COL, F.lit(0))
    docks = F.greatest(DOCKS_COL, F.lit(0))
    target_stock = F.floor((bikes + docks) / 2)
    expected_loss = F.least(
        F.ceil(-F.least(VELOCITY_COL, F.lit(0.0)) * LEAD_MINUTES), bikes
    )
    is_pickup = F.col("alert_type") == "DOCK_OVERFLOW"
    surplus = F.greatest(bikes - target_stock, F.lit(0))
    shortfall = F.least(
        F.greatest(target_stock - bikes, F.lit(0)) + expected_loss, docks
    )
    return (
        alerts.groupBy(STATION_COL)
        .agg(F.max(alert.withField(ZONE_COL, F.col(ZONE_COL))).alias("alert"))
        .select(STATION_COL, "alert.*")
        .select(
            ZONE_COL,
            STATION_COL,
            "lat",
            "lon",
            holds(has_valid_position()).alias("has_position"),
            is_pickup.alias("is_pickup"),
            F.when(is_pickup, surplus).otherwise(shortfall).alias("wanted"),
            F.greatest(F.ceil((bikes + docks) * 2 * LOW_SHARE) - docks, F.lit(0)).alias(
                "least"
            ),
            severity_level().alias("severity"),
            *_ALERT_COLUMNS,
        )
    )


def _z_order_index() -> Column:
    """Return the Z-order index of the row's coordinates, which mostly preserves spatial locality."""
    cells = [
        F.floor((F.col(axis) + 180) / 361 * 2**_Z_ORDER_BITS) for axis in ("lat", "lon")
    ]
    # Parsing binary digits as base 4 inserts a zero between bits so the axes can be interleaved.
    lat_bits, lon_bits = (F.conv(F.bin(cell), 4, 10).cast("bigint") for cell in cells)
    return 2 * lat_bits + lon_bits


def _assign_tours(stops: DataFrame, limits: TourLimits) -> DataFrame:
    def plan_district(district_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = district_pdf.sort_values(
            ["severity", _SCORE, STATION_COL], ascending=[1, 0, 1]
        )
        return build_tours(sorted_pdf, limits)

    add_package_to_worker_path(stops.sparkSession)
    indexed_stops = with_offset(
        stops, "place", F.lit(1), [ZONE_COL], [_z_order_index(), STATION_COL]
    )
    districts = indexed_stops.withColumn(
        "district", F.expr(f"place DIV {MAX_STOPS_PER_DISTRICT}")
    ).withColumns({axis: cartesian_point()[axis] for axis in AXES})
    schema = f"{districts.schema.toDDL()}, tour bigint, stop_no bigint, bikes bigint"
    return checkpoint_rows(
        districts.groupBy(ZONE_COL, "district").applyInPandas(plan_district, schema)
    )


def _assign_trucks(stops: DataFrame, health_df: DataFrame) -> DataFrame:
    """Assign `truck_no` and `trip_no` round-robin. A zone with alerts gets at least one truck."""
    tours = stops.groupBy(*_TOUR_KEY).agg(
        F.min(F.struct("severity", -F.col(_SCORE))).alias("urgency")
    )
    ranked_tours = with_offset(
        tours, "turn", F.lit(1), [ZONE_COL], ["urgency", "district", "tour"]
    )
    trucks_by_zone = health_df.where("is_latest_snapshot").select(
        ZONE_COL, "recommended_truck_dispatches"
    )
    truck_count_sql = "greatest(recommended_truck_dispatches, 1)"
    # One row per configured zone, so the truck counts are always small enough to broadcast.
    assignments = ranked_tours.join(
        F.broadcast(trucks_by_zone), ZONE_COL, "left"
    ).selectExpr(
        *_TOUR_KEY,
        f"turn % {truck_count_sql} + 1 AS truck_no",
        f"turn DIV {truck_count_sql} + 1 AS trip_no",
    )
    return stops.join(assignments, _TOUR_KEY)


def plan_tours(
    alerts: DataFrame, health_df: DataFrame, limits: TourLimits = TourLimits()
) -> DataFrame:
    """Plan tours from the alert and zone health marts, returning one row per stop.

    `load_after` is the truck's load after a stop, and `leg_m` is the distance from the previous
    stop. Stations without valid coordinates are not routed; they are returned with `has_position`
    false and the number of bikes to move, so the dispatcher can assign them manually.
    """
    stops = checkpoint_rows(_build_stops(alerts))
    tour_window = Window.partitionBy(*_TOUR_KEY)
    ordered_window = tour_window.orderBy("stop_no")
    load_delta = F.when(F.col("is_pickup"), F.col("bikes")).otherwise(-F.col("bikes"))
    initial_load = F.greatest(-F.sum(load_delta).over(tour_window), F.lit(0))
    leg_distance = distance_m(
        F.struct(*AXES), F.lag(F.struct(*AXES)).over(ordered_window)
    )
    routed_stops = _assign_trucks(
        _assign_tours(stops.where("has_position"), limits), health_df
    ).withColumns(
        {
            "load_from_depot": initial_load,
            "load_after": initial_load + F.sum(load_delta).over(ordered_window),
            "leg_m": F.when(F.col("stop_no") > 1, leg_distance),
        }
    )
    unrouted_stops = stops.where("NOT has_position").withColumn(
        "bikes", F.col("wanted")
    )
    return routed_stops.unionByName(unrouted_stops, allowMissingColumns=True).select(
        ZONE_COL,
        "truck_no",
        "trip_no",
        "stop_no",
        STATION_COL,
        "lat",
        "lon",
        "has_position",
        F.when(F.col("is_pickup"), "pickup").otherwise("drop_off").alias("action"),
        "bikes",
        "load_from_depot",
        "load_after",
        "leg_m",
        *_ALERT_COLUMNS,
    )


def truck_routes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    models: str | None = None,
) -> DataFrame:
    """Plan ordered pickup and drop-off tours covering every station with an active alert.

    If a `models` directory is given, read the stored marts instead of the landing table.
    """
    return plan_tours(*get_current_marts(spark, data_dir, settings, models))
