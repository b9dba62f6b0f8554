"""Fleet coverage: compare the zone mart's recommended dispatches with the trucks on shift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.geo import lookup_zone
from spokewise.models.zone_health import zone_health
from spokewise.schemas import POLL_TIME_COL, ZONE_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.sinks import read_published
from spokewise.sources.tables import TRUCKS, read_table

_HOUR = "hour_of_day"
_RECOMMENDED = "recommended_truck_dispatches"


def _aggregate_shift_capacity(trucks: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate on-shift truck counts and bike capacity by depot zone and local hour."""
    hours = F.explode(F.array_distinct("shift_hours")).alias(_HOUR)
    return (
        trucks.filter(F.col("capacity") > 0)
        .withColumnsRenamed({"depot_lat": "lat", "depot_lon": "lon"})
        .select(lookup_zone(settings.zones).alias(ZONE_COL), hours, "capacity")
        .filter(F.col(_HOUR).between(0, 23))
        .groupBy(ZONE_COL, _HOUR)
        .agg(
            F.count("*").alias("trucks_on_shift"),
            F.sum("capacity").alias("capacity_on_shift"),
        )
    )


def compute_zone_coverage(
    health_df: DataFrame, trucks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each zone mart row to the on-shift totals of the trucks based in that zone.

    `trucks_short` is the number of trucks needed from other zones. `system_spare_trucks` is the
    total on-shift fleet minus all recommended dispatches for the poll; a negative value means
    reassignment cannot cover every zone. Trucks without a positive capacity are excluded, and
    trucks without depot coordinates are assigned to the fallback zone.
    """
    # At most 24 rows per configured zone, so both are always small enough to broadcast.
    shift_capacity = _aggregate_shift_capacity(trucks, settings)
    fleet_by_hour = shift_capacity.groupBy(_HOUR).agg(
        F.sum("trucks_on_shift").alias("fleet")
    )
    on_shift = F.zeroifnull("trucks_on_shift")
    total_recommended = F.sum(_RECOMMENDED).over(Window.partitionBy(POLL_TIME_COL))
    return (
        health_df.join(F.broadcast(shift_capacity), [ZONE_COL, _HOUR], "left")
        .join(F.broadcast(fleet_by_hour), _HOUR, "left")
        .select(
            ZONE_COL,
            POLL_TIME_COL,
            _HOUR,
            _RECOMMENDED,
            on_shift.alias("trucks_on_shift"),
            F.zeroifnull("capacity_on_shift").alias("capacity_on_shift"),
            F.greatest(F.col(_RECOMMENDED) - on_shift, F.lit(0)).alias("trucks_short"),
            (F.zeroifnull("fleet") - total_recommended).alias("system_spare_trucks"),
        )
    )


def fleet_coverage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    models: str | None = None,
) -> DataFrame:
    """Compare recommended and on-shift truck counts for each zone and poll.

    If a `models` directory is given, read the stored zone mart instead of the landing table.
    """
    if models:
        health_df = read_published(spark, f"{models}/zone_health")
    else:
        health_df = zone_health(spark, data_dir, settings)
    return compute_zone_coverage(
        health_df, read_table(spark, data_dir, TRUCKS), settings
    )
