"""Zoning model: enrich velocity rows with their zone and the station's source or sink role."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.flow import station_role
from spokewise.functions.geo import lookup_zone
from spokewise.models.staging import stage, read_staged_history
from spokewise.models.velocity import LOOKUP_COLUMNS, add_velocity
from spokewise.schemas import INGEST_DATE_COL, POLL_TIME_COL, VELOCITY_COL, ZONE_COL
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.sinks import Layout, publish_job_table
from spokewise.sources.tables import load_run_inputs

# Sort by poll time so marts that read only the latest poll can skip most of the table.
ZONED_LAYOUT = Layout(
    (INGEST_DATE_COL,), (POLL_TIME_COL,), small_scans=True, statistics_of=LOOKUP_COLUMNS
)


def add_zones(velocity: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the zone for each row's coordinates and the station's role at that poll."""
    return velocity.withColumns(
        {
            ZONE_COL: lookup_zone(settings.zones),
            "station_role": station_role(VELOCITY_COL),
        }
    )


def zoned_history(
    spark: SparkSession, data_dir: str, settings: Settings, last_used: str
) -> DataFrame:
    """Return historical zoned rows for a caller that reads stored columns through `last_used`."""
    staged_df = read_staged_history(spark, data_dir, settings)
    return add_zones(add_velocity(staged_df, last_used=last_used), settings)


def zoned_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the table of velocity rows with their zone and source or sink role."""
    staged_df = stage(*load_run_inputs(spark, data_dir, settings))
    zoned_df = add_zones(
        add_velocity(staged_df, time_zone=settings.time_zone), settings
    )
    return publish_job_table(target, "zoned_snapshots", zoned_df, ZONED_LAYOUT)
