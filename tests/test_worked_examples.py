"""Small test cases with expected results computed by hand, independently of the jobs and their SQL."""

import json
from datetime import date

import pytest

from spokewise.jobs import JOBS
from tests.compare import values
from tests.made_up import (
    BASE_TIME,
    at,
    make_feed_document,
    information_entry,
    make_snapshot,
    make_status_entry,
    make_trip,
    write_tables,
)

TODAY = date(2023, 1, 31)
ROMA = "Roma / Condesa"
CENTRO = "Centro Histórico"
CENTRO_COORDS = {"lat": 19.43, "lon": -99.13}


@pytest.fixture
def result(spark, tmp_path):
    """Return a job runner that collects the requested columns (default: all) as sorted tuples."""

    def run_job(job_name: str, columns: str = "", **tables: list[dict]) -> list[tuple]:
        result_df = JOBS[job_name](spark, write_tables(tmp_path, **tables))
        return values(result_df, *(columns.split() or result_df.columns))

    return run_job


def make_snapshot_series(
    station: str, bikes_by_minute: dict, capacity: int = 20
) -> list[dict]:
    return [
        make_snapshot(station, at(m), bikes, capacity - bikes)
        for m, bikes in bikes_by_minute.items()
    ]


def test_outage_ends_episode_without_recovery(result):
    rows = make_snapshot_series("a", {0: 0, 15: 0, 40.9: 4, 55: 20, 100: 20, 115: 0})
    assert result("empty_and_full_episodes", station_snapshots=rows) == [
        ("a", at(0), "empty", at(15), 2, at(40.9), 40),
        ("a", at(55), "full", at(55), 1, None, None),
        ("a", at(100), "full", at(100), 1, None, None),
        ("a", at(115), "empty", at(115), 1, None, None),
    ]


def test_stale_streak_continues_across_missed_polls(result):
    rows = make_snapshot_series("steady", dict.fromkeys(range(0, 105, 15), 5))
    rows += [
        make_snapshot("frozen", at(m), station_last_reported_utc=at(-1))
        for m in (0, 15, 60, 75)
    ]
    assert result("station_feed_reliability", station_snapshots=rows) == [
        ("frozen", at(0), at(75), 4, 2, 2, 3, 3, False),
        ("steady", at(0), at(90), 7, 0, 0, 0, 0, True),
    ]


def test_slots_forward_fill_latest_reading_for_up_to_30_minutes(result):
    rows = make_snapshot_series("a", {1: 9, 14: 8, 15: 7, 74: 6, 76: 5})
    columns = "slot_utc num_bikes_available age_seconds"
    assert result("quarter_hour_series", columns, station_snapshots=rows) == [
        (at(15), 7, 0),
        (at(30), 7, 900),
        (at(45), 7, 1800),
        (at(75), 6, 60),
    ]


def test_smoothing_uses_steps_ending_in_trailing_hour(result):
    rows = make_snapshot_series("a", {0: 20, 20: 10, 40: 15, 60: 14, 80: 13})
    columns = "ingested_at_utc steps_used velocity_per_min est_minutes_to_empty"
    assert result("smoothed_velocity", columns, station_snapshots=rows) == [
        (at(0), 0, None, None),
        (at(20), 1, -0.5, 20.0),
        (at(40), 2, -0.125, 120.0),
        (at(60), 3, -0.1, 140.0),
        (at(80), 3, 0.05, None),
    ]


def test_warning_is_true_positive_if_station_empties_within_30_minutes(result):
    rows = make_snapshot_series("true", {0: 12, 10: 4, 40: 0}) + make_snapshot_series(
        "false", {0: 12, 10: 4, 20: 1, 41: 0}
    )
    rows += make_snapshot_series("slow", {0: 10, 10: 6, 20: 6}) + make_snapshot_series(
        "unseen", {0: 12, 10: 4}
    )
    assert result("imminent_empty_backtest", station_snapshots=rows) == [
        ("critical", 3, 2, 2 / 3),
        ("medium", 1, 0, 0.0),
    ]


def test_largest_surplus_fills_largest_deficit_first(result):
    stock = {
        "big need": (0, 24),
        "need": (1, 19),
        "big offer": (30, 0),
        "offer": (8, 0),
    }
    rows = [
        make_snapshot(station, BASE_TIME, *counts) for station, counts in stock.items()
    ]
    rows.append(make_snapshot("elsewhere", BASE_TIME, 40, 0, **CENTRO_COORDS))
    assert result("zone_transfer_plan", station_snapshots=rows) == [
        (ROMA, "big offer", "big need", 12),
        (ROMA, "big offer", "need", 3),
        (ROMA, "offer", "need", 4),
    ]


def test_service_area_lookup_prefers_lowest_priority_value_then_lowest_id(result):
    boxes = [
        (1, 2, 19.0, 20.0),
        (3, 1, 19.41, 19.41),
        (2, 1, 19.4, 19.42),
        (4, 0, 20.0, 19.0),
    ]
    areas = [
        dict(
            zip(("area_id", "priority", "lat_min", "lat_max"), box),
            lon_min=-100.0,
            lon_max=0.0,
        )
        for box in boxes
    ]
    rows = make_snapshot_series("a", {0: 1, 15: 1}) + [
        make_snapshot("a", at(30), lat=19.5)
    ]
    rows.append(make_snapshot("b", BASE_TIME, lat=None))
    columns = "station_id lat snapshot_rows matching_areas area_id"
    assert result(
        "service_area_lookup", columns, station_snapshots=rows, service_areas=areas
    ) == [
        ("a", 19.41, 2, 3, 2),
        ("a", 19.5, 1, 1, 1),
        ("b", None, 1, 0, None),
    ]


def test_rankings_break_ties_by_station_id_and_ignore_duplicates(result):
    stock = zip("aabcdefg", [0, 0, 20, 20, 5, 5, 9, 12])
    rows = [
        make_snapshot(station, BASE_TIME, bikes, 20 - bikes) for station, bikes in stock
    ]
    rows += [
        make_snapshot("closed", BASE_TIME, 0, is_renting=False),
        make_snapshot("void", BASE_TIME, 0, 0),
    ]
    columns = "side place station_id"
    ranked_rows = result(
        "emptiest_and_fullest_stations", columns, station_snapshots=rows
    )
    assert "".join(station for _, _, station in ranked_rows) == "adefg" + "bcgfd"


def test_redelivery_can_be_late_and_out_of_order(result):
    delivery_times = [(0, 1), (0, 30.02), (15, 16), (30, 60), (60, 59.5)]
    documents = [
        {
            **make_feed_document(doc_id, at(fetched_minute), []),
            "landed_at_utc": at(landed_minute),
        }
        for doc_id, (fetched_minute, landed_minute) in enumerate(delivery_times)
    ]
    assert result("feed_delivery_lateness", status_feed=documents) == [
        (at(0), 4, 1, 2, 1, 1801),
        (at(60), 1, 0, 0, 0, -30),
    ]


def test_field_drift_counts_duplicate_json_key_once_per_entry(result):
    # Synthetic payloads; the second has a duplicate key and a non-object entry.
    documents = [
        make_feed_document(
            1, at(0), [{"station_id": "a", "x": {"nested": 1}}, {"station_id": None}]
        ),
        make_feed_document(
            2, at(15), '{"data": {"stations": [7, {"x": 1, "x": null}]}}'
        ),
    ]
    assert result("feed_field_drift", status_feed=documents) == [
        ("status_feed", "station_id", True, 1, 2, 1, at(0), at(0)),
        ("status_feed", "x", False, 2, 2, 1, at(0), at(15)),
    ]


def test_duplicate_json_key_does_not_change_validation_result(result):
    valid_payload = make_feed_document(0, BASE_TIME, [7, make_status_entry("a")])[
        "payload"
    ]
    # The duplicate key is synthetic, added for this test.
    payloads = [valid_payload, '{"ttl": 1, "ttl": 2, ' + valid_payload[1:]]
    documents = [
        make_feed_document(doc_id, BASE_TIME, payload)
        for doc_id, payload in enumerate(payloads)
    ]
    columns = "verdict entry_count missing_fields"
    assert (
        result("feed_document_checks", columns, status_feed=documents)
        == [("ok", 2, [])] * 2
    )


def test_latest_valid_manifest_is_current(result):
    def make_manifest(doc_id: int, *feeds: dict) -> dict:
        return make_feed_document(
            doc_id, at(doc_id), json.dumps({"data": {"en": {"feeds": feeds}}})
        )

    manifests = [
        make_manifest(1, {"name": "status", "url": "old"}),
        make_manifest(
            2, {"name": "status", "url": "first"}, {"name": "status", "url": "last"}
        ),
        make_manifest(3, {"name": "status", "url": "broken"}, {"name": "no address"}),
    ]
    columns = "doc_id url is_current"
    assert result("feed_manifest_urls", columns, feed_manifests=manifests) == [
        (1, "old", False),
        (2, "last", True),
    ]


def test_reverting_to_earlier_values_creates_new_version(result):
    station_capacities = [("a", 20), ("a", 20), ("a", 30), ("b", 30), ("a", 20)]
    documents = [
        make_feed_document(
            doc_id, at(doc_id), [information_entry(station, capacity=capacity)]
        )
        for doc_id, (station, capacity) in enumerate(station_capacities)
    ]
    columns = "station_id version capacity valid_from_utc valid_to_utc is_current"
    assert result(
        "station_information_history", columns, information_feed=documents
    ) == [
        ("a", 1, 20, at(0), at(2), False),
        ("a", 2, 30, at(2), at(4), False),
        ("a", 3, 20, at(4), None, True),
        ("b", 1, 30, at(3), None, True),
    ]


def test_uptime_includes_missing_hours_and_excludes_current_hour(result):
    shared_minutes = (0, 15, 120, 240)
    a_only_minutes = (180, 195)
    rows = make_snapshot_series(
        "a", dict.fromkeys(shared_minutes + a_only_minutes, 5)
    ) + make_snapshot_series("b", dict.fromkeys(shared_minutes, 5))
    uptime = result("daily_ingestion_uptime", station_snapshots=rows)
    assert uptime == [(TODAY, 4, 1, 1, 1, 1, 0.25)]


@pytest.fixture
def feeds() -> dict[str, list[dict]]:
    entries = [
        make_status_entry("b", 0),
        make_status_entry("a", 1, 19),
        make_status_entry("unlisted", 0),
    ]
    return {
        "status_feed": [
            make_feed_document(1, BASE_TIME, entries),
            make_feed_document(
                2, at(15), [make_status_entry("a", 20, 0, is_renting=0)]
            ),
            make_feed_document(3, at(30), None),
        ],
        "information_feed": [
            make_feed_document(1, BASE_TIME, list(map(information_entry, "ab")))
        ],
    }


def test_poll_report_rankings_exclude_rejected_and_offline_stations(result, feeds):
    columns = "total_stations stations_offline rejected_rows side place station_id"
    assert result("extract_poll_report", columns, **feeds) == [
        (1, 1, 0, "none", 0, None),
        (2, 0, 1, "emptiest", 1, "b"),
        (2, 0, 1, "emptiest", 2, "a"),
        (2, 0, 1, "fullest", 1, "a"),
        (2, 0, 1, "fullest", 2, "b"),
    ]


def test_reconciliation_reports_unexplained_stock_changes_as_added_or_removed(result):
    rows = make_snapshot_series("a", {0: 10, 15: 9, 30: 18, 45: 3, 120: 0})
    trips = [
        make_trip("a", 0, "a", 10),
        make_trip("a", 5, None, None),
        make_trip("a", 15, "a ", 20),
        make_trip("b", 50, "a", 40),
        make_trip("a", 60, "a", 70),
    ]
    assert result("stock_trip_reconciliation", station_snapshots=rows, trips=trips) == [
        ("a", TODAY, 3, 2, 2, 2, -7, 9, 16)
    ]


def test_trip_endpoints_use_point_in_time_station_locations(result):
    rows = [
        make_snapshot("mover", at(0)),
        make_snapshot("mover", at(30), **CENTRO_COORDS),
    ]
    rows += [
        make_snapshot("c", at(0), **CENTRO_COORDS),
        make_snapshot("c", at(5), lat=0.0, lon=0.0),
    ]
    trips = [
        make_trip("mover", 0, "c", 10),
        make_trip("mover", 29, "c", 50),
        make_trip("c", 1, "mover", 29),
        make_trip("c", 20, "mover", 30),
        make_trip("c", -1, "c", 3_000),
        make_trip("c", 9, "c", 8),
    ]
    assert result("zone_trip_flows", station_snapshots=rows, trips=trips) == [
        (TODAY, "morning_rush", CENTRO, CENTRO, 1, 600.0, 0),
        (TODAY, "morning_rush", CENTRO, ROMA, 1, 1680.0, -1),
        (TODAY, "morning_rush", ROMA, CENTRO, 2, 930.0, 1),
        (TODAY, "morning_rush", "unknown", CENTRO, 1, 180_060.0, 1),
    ]
