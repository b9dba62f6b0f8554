"""Look up a table's poll times and filter by them with predicate pushdown.

Timestamps are collected first and then used as literals. Unlike a join, a literal lets Spark prune
date partitions and skip row groups.
"""

import operator
from dataclasses import replace
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.clock import EPOCH, MICROSECOND, utc_date
from spokewise.schemas import INGEST_DATE_COL, POLL_TIME_COL
from spokewise.settings import Settings


class TimeSpan(NamedTuple):
    first: datetime
    last: datetime


def collect_timestamps(df: DataFrame, *aggregates: Column) -> list[datetime | None]:
    """Collect global timestamp aggregates as UTC datetimes, regardless of the driver's time zone."""
    values = df.agg(*[F.unix_micros(aggregate) for aggregate in aggregates]).first()
    return [None if value is None else EPOCH + value * MICROSECOND for value in values]


def get_time_span(df: DataFrame, time_col: str = POLL_TIME_COL) -> TimeSpan | None:
    """Return the min and max of a timestamp column, or None if the DataFrame is empty."""
    first, last = collect_timestamps(df, F.min(time_col), F.max(time_col))
    return None if first is None else TimeSpan(first, last)


def get_partition_dates(df: DataFrame, time_col: str = POLL_TIME_COL) -> list[date]:
    """Return the rows' partition dates: the sorted, distinct UTC dates of a timestamp column."""
    return sorted(day for (day,) in df.select(utc_date(time_col)).distinct().collect())


def get_latest_poll_time(df: DataFrame) -> datetime:
    """Return the latest poll time, or the epoch for empty input, where no time would match a row."""
    (latest,) = collect_timestamps(df, F.max(POLL_TIME_COL))
    return latest or EPOCH


def resolve_as_of(settings: Settings, snapshots: DataFrame) -> Settings:
    """Return the settings with `as_of` defaulting to the latest poll time."""
    return (
        settings
        if settings.as_of
        else replace(settings, as_of=get_latest_poll_time(snapshots))
    )


def filter_polled_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows polled in [start, end], pruning date partitions outside that range."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            df = df.filter(compare(F.col(POLL_TIME_COL), F.lit(bound)))
            if INGEST_DATE_COL in df.columns:
                df = df.filter(
                    compare(
                        F.col(INGEST_DATE_COL), bound.astimezone(timezone.utc).date()
                    )
                )
    return df


def filter_latest_poll(df: DataFrame) -> DataFrame:
    """Filter to the latest poll, using a predicate that is pushed down to the scan."""
    latest = get_latest_poll_time(df)
    return filter_polled_between(df, latest, latest)
