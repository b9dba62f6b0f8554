"""Test spatial search, matching and routing against brute force on sparse, dense and co-located stations."""

import math
import random

import pytest

from spokewise.dispatch.fleet import fleet_coverage
from spokewise.dispatch.neighbours import (
    nearest_donor_stations,
    pickup_dropoff_matching,
    shortage_hotspots,
)
from spokewise.dispatch.notifications import alert_changes
from spokewise.dispatch.routes import truck_routes
from spokewise.dispatch.transfers import zone_transfer_plan
from spokewise.dispatch.visits import rebalancing_visits
from spokewise.dispatch.work_queue import dispatch_queue
from spokewise.models.zone_health import zone_health
from spokewise.schemas import STATION_COL, ZONE_COL
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.made_up import BASE_TIME, at, make_snapshot, make_truck, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed station data: a third co-located, the rest on a grid, clustered or far away."""
    rng = random.Random(5)
    positions = [(19.41, -99.17)] * 500
    positions += [
        (19.41 + y / 250, -99.17 + x / 250) for y in range(8) for x in range(8)
    ] * 4
    positions += [
        (19.42 + rng.random() / 99, -99.2 + rng.random() / 99) for _ in range(500)
    ]
    positions += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    positions += [(89.999, rng.uniform(-180, 180)) for _ in range(20)]
    positions += [
        (rng.random() / 99, rng.choice([-179.999, 179.999])) for _ in range(20)
    ]
    rng.shuffle(positions)
    rows = [
        make_snapshot(str(i), BASE_TIME, bikes, 30 - bikes, lat=lat, lon=lon)
        for i, (lat, lon) in enumerate(positions)
        for bikes in [rng.choice([0, 1, 2, 15, 20, 29, 30])]
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), station_snapshots=rows)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def haversine_m(a: dict, b: dict) -> int:
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["lat"], b["lat"], a["lon"] - b["lon"])
    )
    haversine = math.sin((lat_a - lat_b) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine))))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "search", [nearest_donor_stations, shortage_hotspots, zone_transfer_plan]
)
def test_search_matches_brute_force_on_skewed_data(spark, crowded_dir, search):
    assert_same_rows(
        search(spark, crowded_dir), run_reference_sql(search.__name__, crowded_dir)
    )


def assert_matches_sequential_scan(spark, data_dir):
    stations = run_reference_sql("current_stations", data_dir).to_pylist()
    receivers = [station for station in stations if station["is_short"]]
    donors = [station for station in stations if station["is_overflowing"]]
    pairs = sorted(
        (haversine_m(a, b), a[STATION_COL], b[STATION_COL])
        for a in receivers
        for b in donors
    )
    matches, matched_donors = {}, set()
    for distance, receiver_id, donor_id in pairs:
        if (
            distance <= 2000
            and receiver_id not in matches
            and donor_id not in matched_donors
        ):
            matches[receiver_id] = (donor_id, distance)
            matched_donors.add(donor_id)
    expected = sorted(
        (s[STATION_COL], *matches.get(s[STATION_COL], (None, None))) for s in receivers
    )
    matched_df = pickup_dropoff_matching(spark, data_dir)
    assert matches and values(matched_df, *matched_df.columns) == expected


@pytest.mark.usefixtures("many_partitions")
def test_matching_equals_sequential_scan_of_all_pairs(spark, data_dir):
    assert_matches_sequential_scan(spark, data_dir)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("limit", [0, 150])
def test_matching_is_unchanged_when_region_is_split_across_tasks(
    spark, crowded_dir, monkeypatch, limit
):
    monkeypatch.setattr("spokewise.operators.matching.REGION_POINTS", limit)
    assert_matches_sequential_scan(spark, crowded_dir)


def test_matching_two_dense_clusters_does_not_enumerate_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("spokewise.operators.matching.pairs_within")
    rng = random.Random(6)
    rows = [
        make_snapshot(
            str(i),
            BASE_TIME,
            bikes,
            30 - bikes,
            lat=lat,
            lon=min_lon + rng.random() / 200,
        )
        for i, (bikes, min_lon) in enumerate([(0, -99.17), (30, -99.154)] * 600)
        for lat in [19.41 + rng.random() / 200]
    ]
    assert_matches_sequential_scan(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )


def test_route_balances_pickups_and_dropoffs_in_nearest_neighbour_order(
    spark, tmp_path
):
    stations = {
        "a": (0, 0),
        "b": (0, 10),
        "c": (0, 5),
        "full": (40, 1),
        "fuller": (40, 3),
    }
    stations |= {"far": (0, 100), "nowhere": (0, None)}
    rows = [
        make_snapshot(
            station,
            BASE_TIME,
            bikes,
            0 if bikes else 20,
            lat=1.0,
            lon=lon_offset and lon_offset / 1000,
        )
        for station, (bikes, lon_offset) in stations.items()
    ]
    stops_df = truck_routes(spark, write_tables(tmp_path, station_snapshots=rows))
    columns = (
        "truck_no",
        "stop_no",
        STATION_COL,
        "bikes",
        "load_from_depot",
        "load_after",
    )
    assert values(stops_df, *columns) == [
        (None, None, "nowhere", 10, None, None),
        (1, 1, "fuller", 15, 0, 15),
        (1, 2, "full", 15, 0, 30),
        (1, 3, "a", 10, 0, 20),
        (1, 4, "c", 10, 0, 10),
        (1, 5, "b", 10, 0, 0),
        (2, 1, "far", 10, 10, 0),
    ]


def test_zone_has_truck_shortage_while_its_trucks_are_off_shift(
    spark, tmp_path, target
):
    roma, centro = (19.41, -99.18), (19.43, -99.13)
    rows = [
        make_snapshot(str(lat), BASE_TIME, 0, lat=lat, lon=lon)
        for lat, lon in (roma, centro)
    ]
    zone_health(
        spark, write_tables(tmp_path / "polls", station_snapshots=rows), target=target
    )
    trucks = [
        make_truck(1, roma, 30, [8, 8]),
        make_truck(2, roma, 40, [7, 8]),
        make_truck(3, roma, 0, [8]),
    ]
    trucks += [make_truck(4, centro, 60, [14]), make_truck(5, (None, None), 24, [8])]
    coverage_df = fleet_coverage(
        spark, write_tables(tmp_path / "fleet", trucks=trucks), models=target
    )
    columns = (
        ZONE_COL,
        "trucks_on_shift",
        "capacity_on_shift",
        "trucks_short",
        "system_spare_trucks",
    )
    assert values(coverage_df, *columns) == [
        ("Centro Histórico", 0, 0, 1, 1),
        ("Roma / Condesa", 2, 70, 0, 1),
    ]


def test_queue_excludes_alerts_older_than_30_minutes(spark, tmp_path):
    for minutes, expected in ((30, [(1, "a")]), (30.01, [])):
        rows = [
            make_snapshot("a", BASE_TIME, 0),
            make_snapshot("a", at(minutes), is_renting=False),
        ]
        data_dir = write_tables(tmp_path / str(minutes), station_snapshots=rows)
        assert (
            values(dispatch_queue(spark, data_dir), "queue_rank", STATION_COL)
            == expected
        )


def test_only_changed_alerts_trigger_notifications(spark, tmp_path):
    bike_counts = {
        "new": (4, 3),
        "worse": (1, 0),
        "better": (0, 3),
        "over": (0, 9),
        "same": (0, 0),
    }
    rows = [
        make_snapshot(station, at(15 * poll_index), count, 40 - count)
        for station, counts in {**bike_counts, "silent": (0,)}.items()
        for poll_index, count in enumerate(counts)
    ]
    changes_df = alert_changes(spark, write_tables(tmp_path, station_snapshots=rows))
    assert values(
        changes_df, STATION_COL, "change", "previous_severity", "alert_severity"
    ) == [
        ("better", "eased", "critical", "medium"),
        ("new", "raised", None, "medium"),
        ("over", "cleared", "critical", None),
        ("silent", "unconfirmed", "critical", None),
        ("worse", "escalated", "high", "critical"),
    ]


@pytest.mark.parametrize(
    "minutes_later, changes", [(0.2, []), (45, [("unconfirmed",)])]
)
def test_duplicate_poll_or_outage_does_not_clear_drain_alert(
    spark, tmp_path, minutes_later, changes
):
    bikes_by_minute = {0: 60, 15: 45, 30: 30, 30 + minutes_later: 30}
    rows = [
        make_snapshot("a", at(minutes), bikes, 80 - bikes)
        for minutes, bikes in bikes_by_minute.items()
    ]
    data_dir = write_tables(tmp_path, station_snapshots=rows)
    assert values(alert_changes(spark, data_dir), "change") == changes
    assert_same_rows(
        alert_changes(spark, data_dir), run_reference_sql("alert_changes", data_dir)
    )


def test_visit_is_evaluated_from_bike_counts_before_and_after(spark, tmp_path):
    bike_counts = [0, 12, 5, 1, 10, 17, 4]
    rows = [
        make_snapshot("a", at(15 * poll_index), bikes, 20 - bikes)
        for poll_index, bikes in enumerate(bike_counts)
    ]
    visits_df = rebalancing_visits(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )
    assert values(
        visits_df, "action", "bikes_moved", "was_needed", "minutes_until_critical"
    ) == [
        ("drop_off", 12, True, 30),
        ("pickup", 13, False, None),
    ]


def test_overnight_refill_counts_as_visit_but_rush_hour_drain_does_not(spark, tmp_path):
    bikes_by_minute = {-465: 1, -180: 30, 0: 30, 15: 20, 30: 10, 45: 0, 60: 0}
    rows = [
        make_snapshot("a", at(minutes), bikes, 40 - bikes)
        for minutes, bikes in bikes_by_minute.items()
    ]
    visits_df = rebalancing_visits(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )
    columns = ("is_overnight", "action", "bikes_moved", "was_needed")
    assert values(visits_df, *columns) == [(True, "drop_off", 29, True)]
