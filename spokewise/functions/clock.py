"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)

# Inclusive range of local hours for each rush period; all other hours are off-peak.
RUSH_HOURS = {"morning_rush": (7, 9), "evening_rush": (18, 20)}
OFF_PEAK = "off_peak"
TIME_PERIODS = (*RUSH_HOURS, OFF_PEAK)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def _truncate_to_units(microseconds: Column, unit: timedelta) -> Column:
    return F.call_function("div", microseconds, F.lit(to_micros(unit)))


def _floor_to_unit(microseconds: Column, unit: timedelta) -> Column:
    return microseconds - F.pmod(microseconds, F.lit(to_micros(unit)))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return _truncate_to_units(F.unix_micros(end) - F.unix_micros(start), unit)


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add an exact offset to a timestamp. Adding an interval would use the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its UTC period of the given duration."""
    return F.timestamp_micros(_floor_to_unit(F.unix_micros(timestamp), duration))


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration from the epoch to a timestamp."""
    return _truncate_to_units(
        _floor_to_unit(F.unix_micros(timestamp), duration), duration
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(timestamp, ONE_DAY).cast("int"))


def utc_wall_time(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a TIMESTAMP_NTZ."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def hour_start(hour_number: ColumnOrName) -> Column:
    """Return the wall-clock start time of a `LocalTime.hour_number`."""
    return utc_wall_time(F.timestamp_micros(as_column(hour_number) * to_micros(HOUR)))


def _time_since_midnight(time_of_day: time) -> timedelta:
    return datetime.combine(EPOCH.date(), time_of_day, timezone.utc) - EPOCH


class LocalTime:
    """DST-aware date and time fields of a timestamp column in a given time zone."""

    def __init__(self, timestamp: ColumnOrName, time_zone: str):
        self._shifted = F.from_utc_timestamp(timestamp, time_zone)

    def _time_since(self, time_of_day: time) -> Column:
        offset = F.unix_micros(self._shifted) - to_micros(
            _time_since_midnight(time_of_day)
        )
        return F.pmod(offset, F.lit(to_micros(ONE_DAY)))

    @property
    def wall_time(self) -> Column:
        return utc_wall_time(self._shifted)

    @property
    def hour_number(self) -> Column:
        """Date and hour encoded as one integer, for use as a cheap grouping key. See `hour_start`."""
        return period_number(self._shifted, HOUR)

    @property
    def date(self) -> Column:
        return utc_date(self._shifted)

    @property
    def hour(self) -> Column:
        return _truncate_to_units(self._time_since(time(0)), HOUR)

    @property
    def day_of_week(self) -> Column:
        """Day of the week, from 1 (Sunday) to 7 (Saturday)."""
        return F.dayofweek(self.date).cast("bigint")

    @property
    def is_weekend(self) -> Column:
        return self.day_of_week.isin(1, 7)

    @property
    def time_period(self) -> Column:
        period_by_hour = [OFF_PEAK] * 24
        for period, (first, last) in RUSH_HOURS.items():
            period_by_hour[first : last + 1] = [period] * (last - first + 1)
        return F.get(F.lit(period_by_hour), self.hour.cast("int"))

    def is_within(self, start: time, end: time) -> Column:
        """Check whether the time of day is in [start, end). The range may cross midnight."""
        duration = (_time_since_midnight(end) - _time_since_midnight(start)) % ONE_DAY
        return self._time_since(start) < to_micros(duration)
