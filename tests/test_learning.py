"""Test predictor accuracy on the held-out last day and validate clustering against NumPy."""

from datetime import timedelta

import numpy as np
import pytest

from spokewise.learning.clusters import fitted_zone_centres, station_usage_clusters
from spokewise.learning.predictors import bikes_forecast_model, stockout_risk_model
from spokewise.plain_sql import get_reference_sql
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_records,
    run_reference_sql,
)
from tests.made_up import (
    BASE_TIME,
    at,
    generate_edge_case_tables,
    make_snapshot,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_outperforms_persistence_baseline(spark, data_dir, sample_dir):
    forecast = bikes_forecast_model(spark, data_dir).toArrow()
    outcomes = run_reference_sql("outcomes_of_last_day", data_dir).drop_columns(
        "emptied"
    )
    assert_same_rows(
        forecast.drop_columns("forecast_bikes"), outcomes.drop_columns(DOCKS_COL)
    )

    pdf = forecast.to_pandas().merge(outcomes.to_pandas())
    assert pdf.forecast_bikes.between(0, pdf[BIKES_COL] + pdf[DOCKS_COL]).all()
    if data_dir == sample_dir:
        mse = ((pdf.forecast_bikes - pdf.actual_bikes) ** 2).mean()
        assert mse < 0.95 * ((pdf[BIKES_COL] - pdf.actual_bikes) ** 2).mean()


def test_stockout_risk_outperforms_constant_baseline(spark, data_dir, sample_dir):
    risks = stockout_risk_model(spark, data_dir).toArrow()
    outcomes = run_reference_sql("outcomes_of_last_day", data_dir)
    outcomes = outcomes.filter(outcomes[BIKES_COL].to_numpy() > 0)
    assert_same_rows(
        risks.drop_columns("risk"), outcomes.drop_columns([DOCKS_COL, "actual_bikes"])
    )

    assert risks.to_pandas().risk.between(0, 1).all()
    if data_dir == sample_dir:
        labelled = risks.drop_null().to_pandas()
        assert (
            (labelled.risk - labelled.emptied) ** 2
        ).mean() < 0.9 * labelled.emptied.var(ddof=0)


@pytest.mark.parametrize("predictor", [bikes_forecast_model, stockout_risk_model])
def test_predictions_have_no_future_data_leakage(spark, odd_dir, tmp_path, predictor):
    rows = generate_edge_case_tables()["station_snapshots"]
    cutoff = max(row[POLL_TIME_COL] for row in rows) - timedelta(hours=23)
    altered_rows = [
        {**row, BIKES_COL: 0} if row[POLL_TIME_COL] > cutoff else row for row in rows
    ]
    altered_dir = write_tables(tmp_path, station_snapshots=altered_rows)
    prediction_dfs = [predictor(spark, path) for path in (odd_dir, altered_dir)]
    pre_cutoff_dfs = [
        df.where(df[POLL_TIME_COL] <= cutoff).select(
            STATION_COL, POLL_TIME_COL, df.columns[-1]
        )
        for df in prediction_dfs
    ]
    assert not pre_cutoff_dfs[0].isEmpty()
    assert_same_rows(*pre_cutoff_dfs)


@pytest.mark.parametrize("predictor", [bikes_forecast_model, stockout_risk_model])
@pytest.mark.parametrize("earlier_polls", [0, 12])
def test_scores_new_station_with_empty_or_constant_history(
    spark, tmp_path, predictor, earlier_polls
):
    rows = [make_snapshot("old", at(15 * i - 3000)) for i in range(earlier_polls)]
    data_dir = write_tables(
        tmp_path, station_snapshots=[*rows, make_snapshot("new", BASE_TIME, 1, 0)]
    )
    ((station, *_, prediction),) = predictor(spark, data_dir).collect()
    assert station == "new" and 0 <= prediction <= 1


def test_zone_centres_match_ten_numpy_kmeans_iterations(spark, data_dir):
    stations = connect_duckdb(data_dir).sql("""
        SELECT station_id, lat, lon
        FROM station_snapshots
        WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
        QUALIFY row_number() OVER (
            PARTITION BY station_id ORDER BY ingested_at_utc DESC, lat, lon
        ) = 1
        """)
    expected = stations.to_arrow_table()
    points = np.column_stack([expected["lat"], expected["lon"]])
    lats = [19.415, 19.4325, 19.435, 19.405, 19.4525]
    lons = [-99.1725, -99.19, -99.1325, -99.155]
    centres = np.column_stack([lats, [*lons, -99.1325]])
    for _ in range(10):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        labels = (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(
            axis=1
        )
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
    fitted_columns = (labels + 1, *centres[labels].T)
    for name, column in zip(("centre_no", "centre_lat", "centre_lon"), fitted_columns):
        expected = expected.append_column(name, [column])
    assert_same_rows(fitted_zone_centres(spark, data_dir), expected)


def spread(clusters: list[np.ndarray]) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_usage_clusters_converge_with_inertia_at_most_quartile_baseline(
    spark, data_dir
):
    query = f"""
        SELECT station_id, list(fill ORDER BY hour)
        FROM (
            SELECT station_id, hour(local) AS hour, avg(bikes / (bikes + docks)) AS fill
            FROM ({get_reference_sql("readings")})
            WHERE bikes + docks > 0 AND hour >= 5
            GROUP BY ALL
        )
        GROUP BY ALL
        HAVING count(*) = 19
    """
    expected = dict(connect_duckdb(data_dir).sql(query).fetchall())
    rows = collect_records(station_usage_clusters(spark, data_dir))
    assert sorted(row[STATION_COL] for row in rows) == sorted(expected)
    profiles = np.array([row["profile"] for row in rows])
    assert np.allclose(profiles, [expected[row[STATION_COL]] for row in rows])

    labels = np.array([row["cluster_no"] for row in rows])
    assert set(labels) == {1, 2, 3, 4}
    clusters = [profiles[labels == label] for label in (1, 2, 3, 4)]
    distances = [
        ((profiles - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) + 1 == labels).all()
    assert spread(clusters) <= spread(
        np.array_split(profiles[profiles.mean(axis=1).argsort()], 4)
    )


@pytest.mark.parametrize("fills", [[3], [3, 3, 9, 9, 9], [3] * 20 + [4, 5, 6]])
def test_assigns_one_cluster_per_distinct_profile(spark, tmp_path, fills):
    rows = [
        make_snapshot(f"{bikes}-{i}", at(60 * hour), bikes)
        for i, bikes in enumerate(fills)
        for hour in range(24)
    ]
    clusters_df = station_usage_clusters(
        spark, write_tables(tmp_path, station_snapshots=rows)
    )
    assignments = {
        (row[STATION_COL][0], row["cluster_no"]) for row in collect_records(clusters_df)
    }
    assert (
        len(assignments) == len({label for _, label in assignments}) == len(set(fills))
    )
