"""Station demand reports: estimated lost trips and opening stock targets.

The feed reports stock, not trips. A rental and a return within one step cancel out, so the trip
counts are a lower bound. Steps classified as truck moves under `TruckMoveThresholds` are excluded
from the trip counts, and each report counts them as `truck_steps`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import LocalTime
from spokewise.reports.readings import get_reading_steps
from spokewise.reports.truck_moves import TruckMoveThresholds, with_truck_moves
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.tables import read_lookback_snapshots


def lost_trips_estimate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    rule: TruckMoveThresholds = TruckMoveThresholds(),
) -> DataFrame:
    """Estimate each station's lost rentals while empty and lost returns while full.

    Demand during a stockout is imputed from the station's in-stock trip rate for the same hour and
    day type (weekday or weekend). Minutes with no such rate are reported as `unvalued_minutes`.
    """
    prior = F.col("prior")
    bikes_change = F.col("bikes_change")
    step_minutes = F.col("step_minutes")
    local_time = LocalTime(prior[POLL_TIME_COL], settings.time_zone)

    def aggregate_hourly_demand(stock: Column, trips: Column) -> Column:
        is_demand_observable = (stock > 0) & ~F.col("is_truck_move")
        observed_trips = F.sum(
            F.when(is_demand_observable, F.greatest(trips, F.lit(0))).otherwise(0)
        )
        trip_rate = observed_trips / F.sum(F.when(is_demand_observable, step_minutes))
        stockout_minutes = F.sum(F.when(stock == 0, step_minutes).otherwise(0))
        return F.struct(
            observed_trips.alias("served"),
            stockout_minutes.alias("blocked"),
            trip_rate.alias("pace"),
        )

    def aggregate_totals(trip_type: str, state: str) -> list[Column]:
        return [
            F.sum(f"{trip_type}.served").alias(f"observed_{trip_type}"),
            F.sum(f"{trip_type}.blocked").alias(f"{state}_minutes"),
            F.expr(
                f"sum({trip_type}.blocked * coalesce({trip_type}.pace, 0)) AS lost_{trip_type}"
            ),
        ]

    def sum_unvalued_minutes(trip_type: str) -> Column:
        return F.expr(f"sum(if({trip_type}.pace IS NULL, {trip_type}.blocked, 0))")

    return (
        with_truck_moves(
            get_reading_steps(read_lookback_snapshots(spark, data_dir, settings)),
            settings.time_zone,
            rule,
        )
        .groupBy(STATION_COL, local_time.is_weekend, local_time.hour)
        .agg(
            aggregate_hourly_demand(prior[BIKES_COL], -bikes_change).alias("rentals"),
            aggregate_hourly_demand(prior[DOCKS_COL], bikes_change).alias("returns"),
            F.count_if("is_truck_move").alias("truck_steps"),
        )
        .groupBy(STATION_COL)
        .agg(
            *aggregate_totals("rentals", "empty"),
            *aggregate_totals("returns", "full"),
            (sum_unvalued_minutes("rentals") + sum_unvalued_minutes("returns")).alias(
                "unvalued_minutes"
            ),
            F.sum("truck_steps").alias("truck_steps"),
        )
    )


def opening_stock_targets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    rule: TruckMoveThresholds = TruckMoveThresholds(),
) -> DataFrame:
    """Compute each station's overnight rebalancing target, for weekdays and for weekends.

    `usual_drawdown` and `usual_rise` are the average daily peaks of cumulative net outflow and
    inflow from riders. The target leaves an equal buffer on both sides of that range. If the range
    spans all usable docks, no opening stock is sufficient and `needs_day_visit` is set.
    """
    local_time = LocalTime(POLL_TIME_COL, settings.time_zone)
    station_day_window = Window.partitionBy(STATION_COL, "local_date").orderBy(
        POLL_TIME_COL
    )
    usual_drawdown = F.col("usual_drawdown")
    usual_rise = F.col("usual_rise")
    usable_docks = F.col("usable_docks")
    unclamped_target = F.expr(
        "(days * (usable_docks + 1) + drawdowns - rises) DIV (2 * days)"
    )
    rider_net_flow = F.when(F.col("is_truck_move"), 0).otherwise(F.col("bikes_change"))
    return (
        with_truck_moves(
            get_reading_steps(read_lookback_snapshots(spark, data_dir, settings)),
            settings.time_zone,
            rule,
        )
        .withColumns(
            {"local_date": local_time.date, "is_weekend": local_time.is_weekend}
        )
        .withColumn("balance", F.sum(rider_net_flow).over(station_day_window))
        .groupBy(STATION_COL, "local_date", "is_weekend")
        .agg(
            F.greatest(-F.min("balance"), F.lit(0)).alias("drawdown"),
            F.greatest(F.max("balance"), F.lit(0)).alias("rise"),
            F.max(F.col(BIKES_COL) + F.col(DOCKS_COL)).alias("docks"),
            F.count_if("is_truck_move").alias("truck_steps"),
        )
        .groupBy(STATION_COL, "is_weekend")
        .agg(
            F.count("*").alias("days"),
            F.max_by("docks", "local_date").alias("usable_docks"),
            F.sum("drawdown").alias("drawdowns"),
            F.sum("rise").alias("rises"),
            F.avg("drawdown").alias("usual_drawdown"),
            F.avg("rise").alias("usual_rise"),
            F.sum("truck_steps").alias("truck_steps"),
        )
        .select(
            STATION_COL,
            "is_weekend",
            "days",
            usable_docks,
            usual_drawdown,
            usual_rise,
            F.least(F.greatest(unclamped_target, F.lit(0)), usable_docks).alias(
                "target_bikes"
            ),
            F.expr(
                "drawdowns + rises >= greatest(days * usable_docks, 1) AS needs_day_visit"
            ),
            "truck_steps",
        )
    )
