"""Test the eight models against hand-calculated expected results."""

import math
from datetime import datetime, time, timedelta, timezone

import pytest

from spokewise import Settings, Zone
from spokewise.models.alerts import get_latest_zoned_rows, generate_alerts
from spokewise.models.audit import audit_hours
from spokewise.models.kpis import poll_kpis
from spokewise.models.latest_state import add_status
from spokewise.models.staging import stage, staged_snapshots
from spokewise.models.velocity import add_velocity, station_velocity
from spokewise.models.zone_health import score_zones
from spokewise.models.zoning import add_zones
from spokewise.operators import previous_row
from spokewise.schemas import (
    BIKES_COL,
    LOW_BIKES_COL,
    MINUTES_TO_EMPTY_COL,
    POLL_TIME_COL,
    STATION_COL,
    VELOCITY_COL,
    ZONE_COL,
)
from tests.compare import assert_same_rows, collect_records, run_reference_sql, values
from tests.made_up import MINUTES_PER_DAY, BASE_TIME, at, make_df, make_snapshot

ONE_MICROSECOND = timedelta(microseconds=1)


def step(
    station: str,
    bikes_before: int,
    bikes_after: int,
    gap_minutes: float,
    size: int = 40,
    **overrides
) -> list:
    """Return two snapshots of a station `gap_minutes` apart, the later one at `BASE_TIME`."""
    bike_counts = ((at(-gap_minutes), bikes_before), (BASE_TIME, bikes_after))
    return [
        make_snapshot(station, poll_time, bikes, size - bikes, **overrides)
        for poll_time, bikes in bike_counts
    ]


@pytest.fixture
def zoned_now(spark):
    return lambda *snapshot_lists: get_latest_zoned_rows(
        stage(make_df(spark, sum(snapshot_lists, [])))
    )


def test_staging_keeps_operating_stations_in_service_hours_and_lookback(spark):
    rows = [
        make_snapshot("now", BASE_TIME),
        make_snapshot("not renting", BASE_TIME, is_renting=False),
        make_snapshot("not installed", BASE_TIME, is_installed=False),
        make_snapshot("before closing", at(-450) - ONE_MICROSECOND),
        make_snapshot("at closing", at(-450)),
        make_snapshot("before opening", at(-180) - ONE_MICROSECOND),
        make_snapshot("at opening", at(-180)),
        make_snapshot("two days old", at(-2 * MINUTES_PER_DAY)),
        make_snapshot("older", at(-2 * MINUTES_PER_DAY) - ONE_MICROSECOND),
    ]
    staged_stations = [
        station for (station,) in values(stage(make_df(spark, rows)), STATION_COL)
    ]
    assert staged_stations == ["at opening", "before closing", "now", "two days old"]


def test_staging_handles_dst_and_truncates_staleness(spark):
    dst_ts = datetime(2022, 10, 29, 14, 59, tzinfo=timezone.utc)
    standard_ts = datetime(2022, 10, 31, 3, 0, tzinfo=timezone.utc)
    rows = [
        make_snapshot(
            "a",
            dst_ts,
            station_last_reported_utc=dst_ts - timedelta(minutes=16) + ONE_MICROSECOND,
        ),
        make_snapshot(
            "b",
            standard_ts,
            station_last_reported_utc=standard_ts - timedelta(minutes=16),
        ),
        make_snapshot(
            "c",
            standard_ts - ONE_MICROSECOND,
            station_last_reported_utc=None,
            dock_pct=math.nan,
        ),
    ]
    columns = (
        "snapshot_date",
        "hour_of_day",
        "day_of_week",
        "time_period",
        "is_stale_reading",
    )
    assert values(stage(make_df(spark, rows)), STATION_COL, *columns, "dock_pct") == [
        ("a", "2022-10-29", 9, 7, "morning_rush", False, 0.5),
        ("b", "2022-10-30", 21, 1, "off_peak", True, 0.5),
        ("c", "2022-10-30", 20, 1, "evening_rush", None, None),
    ]


def test_settings_override_time_zone_service_hours_threshold_and_zones(spark):
    settings = Settings(
        as_of=at(30),
        time_zone="Asia/Tokyo",
        closes_at=time(23, 15),
        opens_at=time(4),
        alert_threshold=0.3,
        zones=(Zone("Everywhere", -90, 90, -180, 180),),
    )
    df = make_df(
        spark, [make_snapshot("a", at(minutes), 5, 15) for minutes in (0, 15, 600)]
    )
    state_df = add_status(
        add_zones(add_velocity(stage(df, settings)), settings), settings
    )
    assert values(
        state_df, "hour_of_day", LOW_BIKES_COL, ZONE_COL, "station_status"
    ) == [(23, True, "Everywhere", "Critical (<30% bikes)")]


@pytest.mark.parametrize(
    "mistake",
    [
        {"as_of": datetime(2023, 1, 31)},
        {"lookback_days": -1},
        {"alert_threshold": 10},
        {"polls_per_hour": 0},
    ],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)


def test_velocity_bands_roles_and_gaps(zoned_now):
    zoned_df = zoned_now(
        step("a", 20, 10, 20),
        step("b", 14, 10, 20),
        step("c", 12, 10, 20),
        step("d", 11, 10, 20),
        step("e", 11, 10, 30.99),
        step("f", 9, 10, 20),
        step("g", 8, 10, 20),
        step("h", 20, 10, 31),
        step("i", 20, 10, 0.99),
        step("j", 5, 0, 5),
        step("k", 40, 39, 30),
    )
    columns = (VELOCITY_COL, MINUTES_TO_EMPTY_COL, "velocity_status", "station_role")
    assert values(zoned_df, STATION_COL, *columns) == [
        ("a", -0.5, 20.0, "critical_drain", "source"),
        ("b", -0.2, 50.0, "moderate_drain", "source"),
        ("c", -0.1, 100.0, "slow_drain", "source"),
        ("d", -0.05, 200.0, "slow_drain", "neutral"),
        ("e", -1 / 30, 300.0, "stable", "neutral"),
        ("f", 0.05, None, "refilling", "neutral"),
        ("g", 0.1, None, "refilling", "sink"),
        ("h", None, None, "unknown", "neutral"),
        ("i", None, None, "unknown", "neutral"),
        ("j", -1.0, 0.0, "critical_drain", "source"),
        ("k", -1 / 30, 999.0, "stable", "neutral"),
    ]


def test_poll_time_ties_are_broken_by_bike_count_then_remaining_columns(spark):
    rows = [
        make_snapshot("a", at(-10), 9),
        make_snapshot("a", at(-5), 1, is_renting=False),
        make_snapshot("a", BASE_TIME, 7, name="A"),
        make_snapshot("a", BASE_TIME, 4, name="B"),
        make_snapshot("a", BASE_TIME, 4, name=None),
    ]
    velocity_df = add_velocity(stage(make_df(spark, rows)))
    assert values(
        velocity_df, BIKES_COL, "name", "prior_bikes_available", VELOCITY_COL
    ) == [
        (4, None, 9, -0.5),
        (4, "B", 4, None),
        (7, "A", 4, None),
        (9, "Plaza a", None, None),
    ]


@pytest.mark.parametrize("rows_per_task", [0, 500])
def test_velocity_matches_reference_when_hot_keys_are_split(
    spark, odd_dir, monkeypatch, rows_per_task
):
    monkeypatch.setattr(previous_row, "HOT_KEY_ROWS", rows_per_task)
    assert_same_rows(
        station_velocity(spark, odd_dir), run_reference_sql("station_velocity", odd_dir)
    )


def test_zone_is_assigned_from_first_matching_bounding_box(zoned_now):
    positions = [(19.4, -99.19), (19.425, -99.17), (19.431, -99.17), (19.445, -99.12)]
    positions += [(19.446, -99.12), (19.39, -99.14), (19.3899, -99.14), (None, -99.14)]
    rows = [
        make_snapshot(str(i), BASE_TIME, lat=lat, lon=lon)
        for i, (lat, lon) in enumerate(positions)
    ]
    assert [zone for _, zone in values(zoned_now(rows), STATION_COL, ZONE_COL)] == [
        "Roma / Condesa",
        "Roma / Condesa",
        "Reforma / Polanco",
        "Centro Histórico",
        "Tlatelolco / Tepito",
        "Doctores / Narvarte",
        "Otra Zona",
        "Otra Zona",
    ]


def test_alert_types_severities_and_priorities(zoned_now):
    alerts_df = generate_alerts(
        zoned_now(
            step("calm", 20, 20, 15),
            step("draining", 30, 23, 10),
            step("empty", 20, 0, 10),
            step("filling", 35, 37, 10),
            step("low but steady", 2, 2, 15),
            step("nearly gone", 13, 1, 12),
            step("quarter hour left", 8, 4, 15),
        )
    )
    assert values(
        alerts_df,
        STATION_COL,
        "alert_label",
        "alert_severity",
        "dispatch_priority_score",
    ) == [
        ("draining", "Critical drain", "high", 0.2975),
        ("empty", "Bike shortage", "critical", 1.0),
        ("filling", "Dock overflow", "medium", 0.6475),
        ("low but steady", "Bike shortage", "medium", 0.475),
        ("nearly gone", "Bike shortage", "high", 0.975),
        ("nearly gone", "Critical drain", "critical", 0.975),
        ("nearly gone", "Imminent empty", "critical", 0.9333),
        ("quarter hour left", "Imminent empty", "medium", 0.0),
    ]


def test_alert_id_is_derived_from_station_poll_time_and_type(spark):
    low_bikes_and_docks = make_snapshot(
        "a", BASE_TIME, 0, 20, is_critically_low_docks=True
    )
    rows = [
        low_bikes_and_docks,
        make_snapshot("a", BASE_TIME, 1, 30),
        make_snapshot("a", at(-15), 0, 20),
    ]
    zoned_df = add_zones(
        add_velocity(
            stage(make_df(spark, [*rows, make_snapshot("b", BASE_TIME, 0, 20)]))
        )
    )
    alerts = values(
        generate_alerts(zoned_df), "alert_id", STATION_COL, POLL_TIME_COL, "alert_type"
    )
    assert (len(alerts), len(set(alerts)), len({alert[0] for alert in alerts})) == (
        5,
        4,
        4,
    )


def test_zone_health_weights_by_capacity_and_sums_flow_exactly(zoned_now):
    zoned_df = zoned_now(
        step("a", 1, 0, 10, size=10),
        step("b", 32, 30, 10, size=50),
        step("c", 10, 17, 10, size=20, lat=0.0),
        step("d", 7, 3, 10, size=20, lat=0.0),
        [make_snapshot("e", BASE_TIME, 0, 0, lat=19.46, lon=-99.13)],
    )
    metric_columns = (
        "cluster_availability_pct",
        "net_cluster_flow",
        "cluster_flow_direction",
    )
    score_columns = (
        "cluster_health_score",
        "recommended_truck_dispatches",
        "system_availability_pct",
    )
    assert values(score_zones(zoned_df), ZONE_COL, *metric_columns, *score_columns) == [
        ("Otra Zona", 0.5, 0.3, "mild_inflow", 0.75, 0, 0.5),
        ("Roma / Condesa", 0.5, -0.3, "mild_outflow", 0.57, 1, 0.5),
        ("Tlatelolco / Tepito", None, None, "unknown", 0.75, 0, 0.5),
    ]


def test_latest_state_reports_most_severe_station_status(zoned_now):
    counts_by_station = {
        "a": (0, 20),
        "b": (1, 19),
        "c": (19, 1),
        "d": (2, 18),
        "e": (0, 0),
    }
    state_df = add_status(
        zoned_now(
            [
                make_snapshot(s, BASE_TIME, *counts)
                for s, counts in counts_by_station.items()
            ]
        )
    )
    assert values(
        state_df,
        STATION_COL,
        "alert_rank",
        "station_status",
        "estado_estacion",
        "lat_lon",
    ) == [
        ("a", 1, "Empty", "🔴 Vacía", "19.41,-99.18"),
        ("b", 2, "Critical (<10% bikes)", "🟠 Crítica", "19.41,-99.18"),
        ("c", 3, "Full (<10% docks)", "🟡 Sin espacio", "19.41,-99.18"),
        ("d", 4, "Normal", "🟢 Normal", "19.41,-99.18"),
        ("e", 4, "Normal", "🟢 Normal", "19.41,-99.18"),
    ]


def test_audit_distinguishes_overnight_closure_from_feed_outage(spark):
    station_count_by_poll = {
        -240: 10,
        -225: 10,
        -180: 9,
        -165: 9,
        -120: 8,
        -105: 8,
        -60: 10,
        0: 1,
    }
    rows = [
        make_snapshot(str(station), at(minutes), is_renting=minutes >= -180)
        for minutes, station_count in station_count_by_poll.items()
        for station in range(station_count)
    ]
    columns = ("stations_renting", "coverage_pct", "audit_status", "hour_is_healthy")
    assert values(audit_hours(make_df(spark, rows)), "audit_hour", *columns) == [
        (4, 0, 1.0, "system_closed", True),
        (5, 9, 0.9, "healthy", True),
        (6, 8, 0.8, "low_coverage", False),
        (7, 10, 1.0, "gap", False),
        (8, 1, 0.1, "in_progress", None),
    ]


def test_kpi_24h_delta_uses_latest_poll_within_30_minute_tolerance(spark):
    bikes_by_poll = {
        -MINUTES_PER_DAY: 2,
        15 - MINUTES_PER_DAY: 4,
        -16: 6,
        0: 8,
        30: 10,
        31: 12,
    }
    df = make_df(
        spark, [make_snapshot("a", at(m), n, 20 - n) for m, n in bikes_by_poll.items()]
    )
    kpis_df = poll_kpis(stage(df), audit_hours(df))
    columns = (
        "system_availability_pct",
        "system_availability_delta_24h",
        "is_latest_snapshot",
    )
    assert values(kpis_df, *columns, "uptime_24h") == [
        (0.1, None, False, 0.0),
        (0.2, None, False, 0.0),
        (0.3, None, False, 0.0),
        (0.4, 0.2, False, 0.0),
        (0.5, 0.3, False, 0.0),
        (0.6, None, True, 0.0),
    ]


def test_uptime_counts_completed_hours_starting_in_last_24h(spark):
    df = make_df(
        spark,
        [
            make_snapshot("a", at(m))
            for m in (-MINUTES_PER_DAY, 15 - MINUTES_PER_DAY, -16, 0)
        ],
    )
    assert set(values(poll_kpis(stage(df), audit_hours(df)), "uptime_24h")) == {(0.5,)}


def test_empty_lookback_window_produces_empty_models(spark):
    df = make_df(spark, [make_snapshot("a", BASE_TIME)])
    settings = Settings(as_of=at(9 * MINUTES_PER_DAY))
    assert (
        collect_records(poll_kpis(stage(df, settings), audit_hours(df, settings))) == []
    )
