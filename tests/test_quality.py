"""Test that each data quality check detects the violation it targets."""

from datetime import timedelta

import pytest

from spokewise import Settings
from spokewise.quality.column_checks import (
    accepted_range,
    accepted_values,
    check_table,
    not_null,
    unique,
)
from spokewise.quality.freshness import source_freshness
from spokewise.quality.landing import stored_snapshot_validation
from spokewise.quality.rule_checks import build_rules, run_rule_checks
from spokewise.schemas import SNAPSHOT_COLUMNS, STATION_COL
from spokewise.sources.sinks import read_published
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.made_up import BASE_TIME, at, make_snapshot, write_tables


def test_column_checks_report_failure_counts(spark):
    rows = [
        ("a", 0.0),
        ("a", 1.0),
        ("x", 1.01),
        ("x", -0.01),
        ("y", None),
        *[(None, 0.5)] * 2,
    ]
    checks = [
        not_null("kind"),
        unique("kind"),
        accepted_values("kind", ["a", "b"]),
        accepted_range("share"),
        not_null("share", where="kind = 'a'"),
    ]
    result_df = check_table(
        spark.createDataFrame(rows, "kind string, share double"), checks
    )
    assert values(result_df, *result_df.columns) == [
        ("kind", "accepted_values", 7, 2, "fail"),
        ("kind", "not_null", 7, 2, "fail"),
        ("kind", "unique", 7, 2, "fail"),
        ("share", "accepted_range", 7, 2, "fail"),
        ("share", "not_null", 2, 0, "pass"),
    ]


def test_each_rule_detects_its_violating_row(spark):
    common_schema = (
        "station_id string, ingested_at_utc timestamp, num_bikes_available long"
    )
    alerts_df = spark.createDataFrame(
        [
            ("sound", BASE_TIME, 0, 9, "BIKE_SHORTAGE", 1.0),
            ("orphan", BASE_TIME, 1, 9, "BIKE_SHORTAGE", 0.5),
            ("underrated", BASE_TIME, 9, 0, "DOCK_OVERFLOW", 0.9),
            ("doubled", BASE_TIME, 0, 9, "CRITICAL_DRAIN", 1.0),
        ],
        f"{common_schema}, num_docks_available long, alert_type string, dispatch_priority_score double",
    )
    velocity_df = spark.createDataFrame(
        [
            ("sound", BASE_TIME, 0, 3, 15, -0.2),
            ("orphan", at(-15), 1, 5, 31, 0.2),
            ("underrated", BASE_TIME, 9, 8, 15, -0.001),
            ("doubled", BASE_TIME, 0, None, None, None),
            ("reversed", BASE_TIME, 9, 6, 15, -0.2),
        ],
        f"{common_schema}, prior_bikes_available long, minutes_since_prior_snapshot long,"
        " depletion_velocity_per_min double",
    )
    result_df = run_rule_checks(alerts_df, velocity_df)
    assert values(result_df, *result_df.columns) == [
        ("alerts_have_velocity_source", 4, 1, "fail"),
        ("empty_stations_get_max_priority", 2, 1, "fail"),
        ("no_duplicate_empty_station_alerts", 1, 1, "fail"),
        ("velocity_sign_consistent", 3, 1, "fail"),
    ]
    failing_stations = [
        values(rule.failing_rows(), STATION_COL)
        for rule in build_rules(alerts_df, velocity_df).values()
    ]
    assert failing_stations == [
        [("orphan",)],
        [("underrated",)],
        [("doubled",)],
        [("reversed",)],
    ]


@pytest.mark.parametrize(
    "seconds, age, status",
    [
        (-1.5, -1, "pass"),
        (1800, 1800, "pass"),
        (1800.000001, 1800, "warn"),
        (3600, 3600, "warn"),
        (3600.000001, 3600, "error"),
    ],
)
def test_freshness_status_uses_untruncated_age(spark, tmp_path, seconds, age, status):
    data_dir = write_tables(
        tmp_path, station_snapshots=[make_snapshot("a", BASE_TIME, is_renting=False)]
    )
    checked_at = BASE_TIME + timedelta(seconds=seconds)
    freshness_df = source_freshness(spark, data_dir, Settings(as_of=checked_at))
    assert values(freshness_df, "age_seconds", "status") == [(age, status)]


def test_validation_splits_clean_and_quarantined_rows_without_data_loss(
    spark, odd_dir, target
):
    stored_snapshot_validation(spark, odd_dir, target=target)
    clean_df, quarantine_df = (
        read_published(spark, f"{target}/{name}") for name in ("clean", "quarantine")
    )
    assert (
        quarantine_df.count()
        == quarantine_df.filter("size(failed_columns) > 0").count()
        > 0
    )
    combined_df = clean_df.unionByName(quarantine_df.select(*SNAPSHOT_COLUMNS))
    assert_same_rows(combined_df, run_reference_sql("snapshots_without_nan", odd_dir))
