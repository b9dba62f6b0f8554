"""Run configuration: time settings, service hours, alert threshold and zones."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone


@dataclass(frozen=True)
class Zone:
    """A named bounding box in degrees, with inclusive bounds."""

    name: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    @property
    def midpoint(self) -> tuple[float, float]:
        lat = (self.lat_min + self.lat_max) / 2
        lon = (self.lon_min + self.lon_max) / 2
        return round(lat, 10), round(lon, 10)


# The dashboard's neighbourhood zones. The bounding boxes overlap; the first match takes precedence.
ZONES = (
    Zone("Roma / Condesa", 19.400, 19.430, -99.190, -99.155),
    Zone("Reforma / Polanco", 19.420, 19.445, -99.220, -99.160),
    Zone("Centro Histórico", 19.425, 19.445, -99.145, -99.120),
    Zone("Doctores / Narvarte", 19.390, 19.420, -99.170, -99.140),
    Zone("Tlatelolco / Tepito", 19.440, 19.465, -99.145, -99.120),
)
OTHER_ZONE = "Otra Zona"


@dataclass(frozen=True)
class Settings:
    """Settings for a single run.

    Attributes:
        as_of: The run's reference time; later rows are ignored. None means the table's latest poll.
        lookback_days: Number of days to read before `as_of`. None means the full history.
        time_zone: The stations' IANA time zone ID.
        closes_at: Local time at which service ends for the night.
        opens_at: Local time at which service resumes.
        alert_threshold: Fraction of bikes or docks below which a station is critically low.
            None uses the flags that were stored at load time.
        polls_per_hour: Expected polling frequency of the feed.
        zones: Neighbourhood bounding boxes, in order of precedence.
    """

    as_of: datetime | None = None
    lookback_days: float | None = 2
    time_zone: str = "America/Mexico_City"
    closes_at: time = time(0, 30)
    opens_at: time = time(5, 0)
    alert_threshold: float | None = None
    polls_per_hour: int = 4
    zones: tuple[Zone, ...] = ZONES

    def __post_init__(self):
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        if self.lookback_days is not None and self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.alert_threshold is not None and not 0 <= self.alert_threshold <= 1:
            raise ValueError("alert_threshold is a share between 0 and 1")
        if self.polls_per_hour < 1:
            raise ValueError("polls_per_hour must be at least 1")

    @property
    def lookback_start(self) -> datetime | None:
        """The earliest poll time that the run reads, or None if unbounded."""
        if self.as_of is None or self.lookback_days is None:
            return None
        return self.as_of.astimezone(timezone.utc) - timedelta(days=self.lookback_days)


DEFAULT_SETTINGS = Settings()
# Default settings for reports and backfills.
FULL_HISTORY_SETTINGS = Settings(lookback_days=None)
