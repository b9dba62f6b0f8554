"""Latest state: map coordinates and status for each station in the latest poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.conditions import first_match
from spokewise.functions.stock import LOW_SHARE
from spokewise.models.staging import stage
from spokewise.models.velocity import compute_velocity_since
from spokewise.models.zoning import add_zones
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.polls import get_latest_poll_time
from spokewise.sources.sinks import publish_job_table
from spokewise.sources.tables import load_run_inputs

# Map legend labels in Spanish and English, ordered by alert rank from 1 (most severe) to 4.
SPANISH_STATUSES = ("🔴 Vacía", "🟠 Crítica", "🟡 Sin espacio", "🟢 Normal")
ENGLISH_STATUSES = ("Empty", "Critical (<{:g}% bikes)", "Full (<{:g}% docks)", "Normal")


def _get_alert_threshold(settings: Settings) -> float:
    return LOW_SHARE if settings.alert_threshold is None else settings.alert_threshold


def get_status_labels(settings: Settings = DEFAULT_SETTINGS) -> tuple[str, ...]:
    """Return the English status labels, formatted with the configured alert threshold."""
    return tuple(
        template.format(100 * _get_alert_threshold(settings))
        for template in ENGLISH_STATUSES
    )


def add_status(zoned: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add map coordinates and the most severe status: empty, low bikes, low docks or normal."""
    bike_share = F.col("availability_pct")
    dock_share = F.col("dock_pct")
    threshold = _get_alert_threshold(settings)
    rank = first_match(
        [
            (1, bike_share == 0),
            (2, bike_share < threshold),
            (3, dock_share < threshold),
        ],
        4,
    )
    lat = F.col("lat").cast("string")
    lon = F.col("lon").cast("string")
    return zoned.withColumns(
        {
            "lat_lon": F.concat(lat, F.lit(","), lon),
            "estado_estacion": F.element_at(F.lit(list(SPANISH_STATUSES)), rank),
            "alert_rank": rank.cast("bigint"),
            "station_status": F.element_at(
                F.lit(list(get_status_labels(settings))), rank
            ),
        }
    )


def latest_station_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the map's source table with each operating station's state at the latest poll."""
    staged = stage(*load_run_inputs(spark, data_dir, settings))
    latest_state = add_status(
        add_zones(
            compute_velocity_since(staged, get_latest_poll_time(staged)), settings
        ),
        settings,
    )
    return publish_job_table(target, "latest_station_state", latest_state)
