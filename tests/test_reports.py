"""Test approximate aggregates, the day-ago lookup and demand reports.

Approximations are compared with exact results, and demand with hand-calculated values.
"""

import numpy as np
import pytest

from spokewise.plain_sql import get_reference_sql
from spokewise.reports.demand import lost_trips_estimate, opening_stock_targets
from spokewise.reports.estimates import (
    approx_report_lag_quantiles,
    approx_station_coverage,
    approx_velocity_quantiles,
)
from spokewise.reports.readings import readings
from spokewise.reports.series import station_day_ago_comparison
from spokewise.reports.truck_moves import TruckMoveThresholds
from spokewise.schemas import BIKES_COL, DOCKS_COL, STATION_COL, ZONE_COL
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_records,
    run_reference_sql,
    values,
)
from tests.made_up import (
    MINUTES_PER_DAY,
    BASE_TIME,
    at,
    make_df,
    make_snapshot,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_rows_by_key(data_dir: str, query: str) -> dict:
    """Run a DuckDB query and map each row's first column to its remaining values."""
    rows = connect_duckdb(data_dir).sql(query).fetchall()
    return {key: rest for key, *rest in rows}


def assert_is_quantile(estimate: float, observed: list, probability: float) -> None:
    assert estimate in observed
    assert np.mean(np.array(observed) <= estimate) >= probability - 0.005
    assert np.mean(np.array(observed) < estimate) <= probability + 0.005


def test_station_counts_are_within_five_percent(spark, data_dir):
    exact_counts = query_rows_by_key(
        data_dir,
        """
        SELECT period, count(DISTINCT station_id), count(DISTINCT station_id) FILTER (is_renting)
        FROM (
            SELECT *, timezone('America/Mexico_City', ingested_at_utc) AS local,
                unnest([strftime(local, '%Y-%m-%d %H'), local::DATE::TEXT, 'all']) AS period
            FROM station_snapshots
        )
        GROUP BY ALL
        """,
    )
    estimates = collect_records(approx_station_coverage(spark, data_dir))
    assert sorted(row["period"] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        assert row["level"] == {13: "hour", 10: "day", 3: "all"}[len(row["period"])]
        for name, count in zip(
            ("stations_observed", "stations_renting"), exact_counts[row["period"]]
        ):
            assert abs(row[name] - count) <= (max(0.05 * count, 2) if count else 0)


def test_station_counts_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    rows = [make_snapshot(str(i), BASE_TIME, is_renting=False) for i in range(50_000)]
    estimates_df = approx_station_coverage(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )
    approx_counts = values(estimates_df, "stations_observed", "stations_renting")
    assert approx_counts == [(pytest.approx(50_000, rel=0.05), 0)] * 3


def test_lag_quantile_rank_error_is_within_half_percent(spark, data_dir):
    lags = query_rows_by_key(
        data_dir,
        """
        SELECT epoch(date_trunc('hour', ingested_at_utc)),
            list((epoch_us(ingested_at_utc) - epoch_us(station_last_reported_utc)) // 1000000)
        FROM station_snapshots
        WHERE station_last_reported_utc IS NOT NULL
        GROUP BY ALL
        """,
    )
    for row in collect_records(approx_report_lag_quantiles(spark, data_dir)):
        (observed,) = lags.pop(row["hour_start_utc"].timestamp())
        assert (row["snapshot_rows"], row["max_lag_seconds"]) == (
            len(observed),
            max(observed),
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_seconds"], observed, percentile / 100
            )
    assert not lags


def test_velocity_quantile_rank_error_is_within_half_percent(spark, data_dir):
    velocities = query_rows_by_key(
        data_dir,
        f"""
        SELECT neighborhood_cluster || time_period, list(depletion_velocity_per_min)
        FROM ({get_reference_sql("zoned_history")})
        WHERE depletion_velocity_per_min IS NOT NULL
        GROUP BY ALL
        """,
    )
    for row in collect_records(approx_velocity_quantiles(spark, data_dir)):
        (observed,) = velocities.pop(row[ZONE_COL] + row["time_period"])
        assert row["velocities"] == len(observed)
        for percentile in (1, 10, 50, 90):
            assert_is_quantile(row[f"p{percentile:02}"], observed, percentile / 100)
    assert not velocities


def test_day_ago_lookup_matches_reference_for_irregular_multi_day_polls(
    spark, tmp_path
):
    jitter_seconds = np.random.default_rng(4).choice([-0.5, 0, 0.5, 1, 450], 2000)
    poll_times = [
        at(15 * slot + jitter / 60)
        for slot, jitter in enumerate(jitter_seconds)
        if slot % 7 < 3
    ]
    rows = [make_snapshot("a", poll_time, i) for i, poll_time in enumerate(poll_times)]
    data_dir = write_tables(tmp_path, station_snapshots=rows)
    expected = run_reference_sql("station_day_ago_comparison", data_dir)
    assert_same_rows(station_day_ago_comparison(spark, data_dir), expected)


def make_daily_snapshots(
    station: str, day_offset: int, bike_counts: list[int], size: int = 20
) -> list[dict]:
    poll_times = [
        at(day_offset * MINUTES_PER_DAY + 15 * i) for i in range(len(bike_counts))
    ]
    return [
        make_snapshot(station, poll_time, bikes, size - bikes)
        for poll_time, bikes in zip(poll_times, bike_counts)
    ]


def test_lost_rentals_are_estimated_from_same_hour_rental_rate(spark, tmp_path):
    rows = make_daily_snapshots("a", 0, [6, 3, 0, 0, 0, 0]) + make_daily_snapshots(
        "a", 1, [19, 3]
    )
    lost_trips_df = lost_trips_estimate(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )
    columns = ("observed_rentals", "empty_minutes", "lost_rentals", "unvalued_minutes")
    assert values(lost_trips_df, *columns, "lost_returns", "truck_steps") == [
        (6, 45, 6.0, 15, 0.0, 1)
    ]


def test_rapid_rush_hour_depletion_counts_as_demand(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        station_snapshots=make_daily_snapshots("a", 0, [30, 20, 10, 0, 0], size=40),
    )
    columns = ("observed_rentals", "lost_rentals", "truck_steps")
    assert values(lost_trips_estimate(spark, data_dir), *columns) == [(30, 10.0, 0)]
    assert values(opening_stock_targets(spark, data_dir), "usual_drawdown") == [(30.0,)]
    low_thresholds = TruckMoveThresholds(bikes=1, share=0, per_rush_minute=0)
    assert values(
        lost_trips_estimate(spark, data_dir, rule=low_thresholds), *columns
    ) == [(0, 0.0, 3)]


def test_readings_deduplication_avoids_sort_and_handles_max_long_counts(spark):
    max_long = 2**63 - 1
    counts = [
        ("a", max_long, max_long),
        ("a", max_long, max_long - 1),
        ("b", 1, 0),
        ("b", 0, max_long),
    ]
    rows = [
        {**make_snapshot(s, BASE_TIME), BIKES_COL: bikes, DOCKS_COL: docks}
        for s, bikes, docks in counts
    ]
    deduplicated_df = readings(make_df(spark, rows))
    assert "Sort" not in get_executed_plan(deduplicated_df)
    assert values(deduplicated_df, STATION_COL, BIKES_COL, DOCKS_COL) == [
        ("a", max_long, max_long - 1),
        ("b", 0, max_long),
    ]


def test_opening_target_centres_daily_stock_range_within_capacity(spark, tmp_path):
    rows = make_daily_snapshots("home", 0, [12, 6, 2, 8]) + make_daily_snapshots(
        "home", 1, [18, 12, 14]
    )
    rows += make_daily_snapshots("office", 0, [2, 8, 14, 2]) + make_daily_snapshots(
        "small", 0, [4, 0, 8], size=8
    )
    targets_df = opening_stock_targets(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )
    columns = ("usual_drawdown", "usual_rise", "target_bikes", "needs_day_visit")
    assert values(targets_df, STATION_COL, *columns) == [
        ("home", 8.0, 0.0, 14, False),
        ("office", 0.0, 12.0, 4, False),
        ("small", 4.0, 4.0, 4, True),
    ]
