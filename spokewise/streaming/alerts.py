"""Streaming alerts, and sessionization of each station's repeated alerts into incidents."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions import ColumnOrName
from spokewise.functions.clock import EPOCH, MINUTE, ONE_DAY, shift_timestamp
from spokewise.functions.conditions import all_matches, holds
from spokewise.functions.flow import STEP_LOOKBACK
from spokewise.functions.stock import is_operating
from spokewise.models.alerts import (
    ALERT_LAYOUT,
    SUMMARY_COLUMNS,
    get_latest_zoned_rows,
    generate_alerts,
)
from spokewise.models.staging import is_in_service, stage
from spokewise.operators.joins import broadcast_if_small
from spokewise.schemas import (
    INGEST_DATE_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    SNAPSHOT_COLUMNS,
    STATION_COL,
)
from spokewise.settings import DEFAULT_SETTINGS, Settings
from spokewise.sources.live_tables import (
    LiveTableWriter,
    find_live_table,
    read_live_table,
)
from spokewise.sources.polls import (
    get_partition_dates,
    collect_timestamps,
    filter_polled_between,
    get_time_span,
)
from spokewise.sources.scratch import create_scratch_dir
from spokewise.sources.sinks import Layout, overwrite_partitions
from spokewise.sources.tables import (
    SNAPSHOTS,
    read_days,
    read_if_present,
    list_partition_dates,
    stream_table,
)
from spokewise.streaming.batches import BATCH_PARTITIONS, append_batch, start_job
from spokewise.streaming.rewrites import stream_append_only_snapshots

# Session gap: consecutive signals less than this far apart belong to the same incident.
INCIDENT_GAP = 30 * MINUTE

_INCIDENT_KEY = (STATION_COL, "alert_type")
_STARTED = "started_at_utc"
_LAST_SEEN = "last_seen_at_utc"
_SIGNAL_TYPES = {
    STATION_COL: "string",
    "alert_type": "string",
    POLL_TIME_COL: "timestamp",
    **BATCH_PARTITIONS,
}
_INCIDENT_TYPES = {
    STATION_COL: "string",
    "alert_type": "string",
    _STARTED: "timestamp",
    _LAST_SEEN: "timestamp",
    "polls": "bigint",
    "goes_on": "boolean",
    INGEST_DATE_COL: "date",
}
_INCIDENT_LAYOUT = Layout((INGEST_DATE_COL,), (STATION_COL, _STARTED), pieces=4)


def _filter_relevant_snapshots(df: DataFrame, settings: Settings) -> DataFrame:
    """Return the snapshots that can still affect active alerts.

    Keeps the latest in-service poll and the preceding 30 minutes. A sentinel row with a null
    station records the latest overall poll time, which is the reference time for alert expiry.
    """
    df = filter_polled_between(df, None, settings.as_of)
    latest_in_service, latest_poll = collect_timestamps(
        df,
        F.max(F.when(is_in_service(settings), F.col(POLL_TIME_COL))),
        F.max(POLL_TIME_COL),
    )
    latest_in_service = latest_in_service or EPOCH
    sentinel_df = df.sparkSession.range(1).select(
        F.lit(latest_poll or EPOCH).alias(POLL_TIME_COL)
    )
    recent_df = filter_polled_between(
        df.filter(is_in_service(settings)),
        latest_in_service - STEP_LOOKBACK,
        latest_in_service,
    )
    return recent_df.unionByName(sentinel_df, allowMissingColumns=True)


def start_active_alerts(
    snapshots: DataFrame,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the latest poll's alerts after each batch, using the same logic as the alert mart."""
    snapshot_writer = LiveTableWriter(f"{target}/recent_snapshots")
    alert_writer = LiveTableWriter(f"{target}/active_alerts", ALERT_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.select(*SNAPSHOT_COLUMNS)
        previous_df = find_live_table(
            batch_df.sparkSession, snapshot_writer.path, before=batch_id
        )
        df = df if previous_df is None else df.union(previous_df)
        recent_df = snapshot_writer.publish(
            _filter_relevant_snapshots(df, settings), version=batch_id
        )
        alert_writer.publish(
            generate_alerts(get_latest_zoned_rows(stage(recent_df, settings), settings))
        )

    return start_job(snapshots, process_batch, target, every)


def read_active_alerts(spark: SparkSession, target: str) -> DataFrame:
    return read_live_table(spark, f"{target}/active_alerts")


def _extract_signals(snapshots: DataFrame) -> DataFrame:
    alert_types = all_matches(
        [
            ("BIKE_SHORTAGE", F.col(LOW_BIKES_COL)),
            ("DOCK_OVERFLOW", F.col(LOW_DOCKS_COL)),
        ]
    )
    alerting_df = snapshots.filter(
        is_operating() & (F.col(LOW_BIKES_COL) | F.col(LOW_DOCKS_COL))
    )
    return alerting_df.select(
        STATION_COL, F.explode(alert_types).alias("alert_type"), POLL_TIME_COL
    )


def _is_within_incident_gap(earlier: ColumnOrName, later: Column) -> Column:
    return holds(later < shift_timestamp(earlier, INCIDENT_GAP))


def _build_daily_incidents(signals: DataFrame, previous_day_df: DataFrame) -> DataFrame:
    """Return one row per incident and day with signals, holding its state at the end of that day.

    Signals are sessionized within each day, then the sessions are merged across midnight.
    `previous_day_df` holds the stored incidents for the day before the first day of `signals`,
    so that ongoing incidents keep their original start time.
    """
    daily_window = Window.partitionBy(*_INCIDENT_KEY, INGEST_DATE_COL).orderBy(
        POLL_TIME_COL
    )
    session_start = F.when(
        ~_is_within_incident_gap(
            F.lag(POLL_TIME_COL).over(daily_window), F.col(POLL_TIME_COL)
        ),
        F.col(POLL_TIME_COL),
    )
    daily_sessions = (
        signals.select(*_INCIDENT_KEY, INGEST_DATE_COL, POLL_TIME_COL)
        .distinct()
        .withColumn(_STARTED, session_start)
        .withColumn(_STARTED, F.max(_STARTED).over(daily_window))
        .groupBy(*_INCIDENT_KEY, INGEST_DATE_COL, _STARTED)
        .agg(F.max(POLL_TIME_COL).alias(_LAST_SEEN), F.count("*").alias("polls"))
    )

    key_window = Window.partitionBy(*_INCIDENT_KEY).orderBy(_LAST_SEEN)
    incident_window = Window.partitionBy(*_INCIDENT_KEY, _STARTED).orderBy(_LAST_SEEN)
    is_continuation = _is_within_incident_gap(
        F.lag(_LAST_SEEN).over(key_window), F.col(_STARTED)
    )
    return (
        daily_sessions.unionByName(previous_day_df.drop("goes_on"))
        .withColumn(
            "goes_on",
            _is_within_incident_gap(_LAST_SEEN, F.lead(_STARTED).over(key_window)),
        )
        .withColumn(_STARTED, F.when(~is_continuation, F.col(_STARTED)))
        .withColumn(_STARTED, F.max(_STARTED).over(key_window))
        .withColumn("polls", F.sum("polls").over(incident_window))
    )


def _group_consecutive_days(days: list[date]) -> list[list[date]]:
    """Split sorted dates into groups of consecutive days."""
    groups = []
    for day in days:
        if not groups or day - groups[-1][-1] > ONE_DAY:
            groups.append([])
        groups[-1].append(day)
    return groups


def start_incidents(
    snapshots: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the incident table.

    A batch normally overwrites the last one or two date partitions. If it has older signals, only
    the affected stations are recomputed from that date onward to find the partitions in which an
    incident changes, and only those partitions are overwritten.
    """
    signals_path = f"{target}/signals"
    incidents_path = f"{target}/incidents"

    def process_batch(new_signals: DataFrame, batch_id: int) -> None:
        spark = new_signals.sparkSession
        span = get_time_span(new_signals)
        if span is None:
            return

        def compute_incidents(days: list[date], row_filter=lambda df: df) -> DataFrame:
            signals = read_days(
                spark, signals_path, _SIGNAL_TYPES, [*days, days[-1] + ONE_DAY]
            )
            previous_day_df = read_days(
                spark, incidents_path, _INCIDENT_TYPES, [days[0] - ONE_DAY]
            )
            incidents = _build_daily_incidents(
                row_filter(signals), row_filter(previous_day_df)
            )
            return incidents.filter(
                F.col(INGEST_DATE_COL).between(days[0], days[-1])
            ).select(*_INCIDENT_TYPES)

        append_batch(new_signals.distinct(), signals_path, batch_id)
        first_day = (span.first - INCIDENT_GAP).date()
        days = [
            day for day in list_partition_dates(spark, signals_path) if day >= first_day
        ]
        date_ranges = [days]
        if len(days) > 2 and list_partition_dates(spark, incidents_path):
            affected_keys = broadcast_if_small(
                new_signals.select(*_INCIDENT_KEY).distinct()
            )

            def filter_affected(df: DataFrame) -> DataFrame:
                return df.join(affected_keys, list(_INCIDENT_KEY), "left_semi")

            existing_df = filter_affected(
                read_days(spark, incidents_path, _INCIDENT_TYPES, days)
            )
            date_ranges = _group_consecutive_days(
                get_partition_dates(
                    compute_incidents(days, filter_affected).subtract(existing_df),
                    _LAST_SEEN,
                )
            )
        for date_range in date_ranges:
            overwrite_partitions(
                compute_incidents(date_range), incidents_path, _INCIDENT_LAYOUT
            )

    return start_job(_extract_signals(snapshots), process_batch, target, every)


def read_incidents(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per incident, including open incidents."""
    daily_incidents = read_if_present(spark, f"{target}/incidents", _INCIDENT_TYPES)
    return daily_incidents.filter("NOT goes_on").drop("goes_on", INGEST_DATE_COL)


def stream_active_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the table of active rebalancing alerts as polls arrive."""
    target = target or create_scratch_dir(spark)
    snapshots = stream_append_only_snapshots(spark, data_dir, target)
    start_active_alerts(snapshots, target, settings, every).awaitTermination()
    return read_active_alerts(spark, target).select(*SUMMARY_COLUMNS)


def stream_shortage_incidents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group repeated shortage and overflow alerts into incidents so crews are notified once."""
    target = target or create_scratch_dir(spark)
    start_incidents(
        stream_table(spark, data_dir, SNAPSHOTS), target, every
    ).awaitTermination()
    return read_incidents(spark, target)
