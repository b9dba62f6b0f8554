"""Test skew-resistant operators and exact arithmetic against naive reference implementations."""

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from itertools import accumulate, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise.functions.clock import HOUR
from spokewise.functions.rounding import half_even_share, rounded_ratio
from spokewise.operators.components import connected_components
from spokewise.operators.previous_row import (
    PREVIOUS_COL,
    find_hot_keys,
    with_previous_row,
)
from spokewise.operators.running import with_offset, with_rank
from spokewise.operators.timeline import (
    ZERO_OFFSET,
    SLICE_COL,
    any_between,
    assign_time_slices,
    drop_overlap_rows,
    sum_between,
)
from spokewise.schemas import POLL_TIME_COL
from tests.compare import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with some null keys and values.

    Half of the rows share one hot key, and half of those share one timestamp.
    """
    return spark.range(0, 12_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 301, 7)) AS key",
        "timestamp_seconds(if(id % 4 = 0, 0, pmod(hash(id), 40) * 900)) AS time",
        "nullif(pmod(hash(id, 1), 5), 0) AS value",
        "pmod(hash(id, 2), 50) AS detail",
    )


@pytest.mark.parametrize("rows_per_task, expected", [(1000, [0]), (10_000, [])])
def test_find_hot_keys_returns_only_keys_above_threshold(
    skewed, monkeypatch, rows_per_task, expected
):
    monkeypatch.setattr("spokewise.operators.previous_row.HOT_KEY_ROWS", rows_per_task)
    assert find_hot_keys(skewed, "key") == expected


def test_previous_row_matches_window_lag_when_hot_keys_are_split(skewed):
    df = skewed.drop("id")
    window = Window.partitionBy("key").orderBy("time", "value", "detail")
    expected_df = df.withColumn(
        PREVIOUS_COL, F.lag(F.struct("time", "value")).over(window)
    )
    assert_same_rows(
        with_previous_row(df, "key", ["time", "value"], ["detail"], [0, 5]), expected_df
    )


def test_compressible_hot_key_stays_distributed_with_aqe_coalescing(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    df = with_previous_row(skewed, "key", ["time", "value"], ["detail"], [0])
    pdf = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    partition_fractions = pdf[pdf.key == 0].task.value_counts(normalize=True)
    assert partition_fractions.max() < 0.3


def test_time_sliced_windows_match_unsliced_range_windows(spark):
    df = spark.range(4000).selectExpr(
        "id % 3 AS key",
        f"timestamp_seconds(id * 100 - 200000) AS {POLL_TIME_COL}",
        "nullif(pmod(hash(id), 40), 1) AS value",
    )
    window = Window.partitionBy("key").orderBy(F.unix_seconds(POLL_TIME_COL))
    reference_exprs = {
        "past": F.coalesce(
            F.sum("value").over(window.rangeBetween(-3599, 0)), F.lit(0)
        ),
        "ahead": F.count_if(F.col("value") == 0).over(window.rangeBetween(1, 3600)) > 0,
    }
    sliced_exprs = {
        "past": sum_between("value", "key", -HOUR, ZERO_OFFSET),
        "ahead": any_between(F.col("value") == 0, "key", ZERO_OFFSET, HOUR),
    }
    result_df = drop_overlap_rows(
        assign_time_slices(df, ["key"], HOUR, HOUR).withColumns(sliced_exprs)
    )
    assert_same_rows(result_df.drop(SLICE_COL), df.withColumns(reference_exprs))


def test_offsets_match_exclusive_running_sum(skewed):
    size = F.col("detail").cast("bigint")
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn(
        "offset", F.coalesce(F.sum(size).over(window), F.lit(0))
    )
    assert_same_rows(with_offset(skewed, "offset", size, ["key"], ["id"]), expected_df)


def test_offsets_are_global_without_partition_key(spark):
    offsets_df = with_offset(spark.range(500), "offset", F.col("id"), [], ["id"])
    assert values(offsets_df, "id", "offset") == list(
        enumerate(accumulate(range(499), initial=0))
    )


def test_ranks_match_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("time").orderBy(F.asc_nulls_last("value")))
    expected_df = skewed.withColumn("rank", rank.cast("bigint"))
    assert_same_rows(with_rank(skewed, "rank", "time", "value"), expected_df)


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain_nodes = [f"c{i:03}" for i in random.Random(3).sample(range(300), 300)]
    star_edges = [("s99", f"s{i:02}") for i in range(99)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, ("q", "p")]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string").repartition(8)
    )
    sizes = values(components_df.groupBy("component").count(), "component", "count")
    assert sizes == [("c000", 300), ("p", 2), ("s00", 100)]


@pytest.mark.parametrize(
    "ratio, mode", [(rounded_ratio, ROUND_HALF_UP), (half_even_share, ROUND_HALF_EVEN)]
)
def test_ratio_rounding_matches_decimal(spark, ratio, mode):
    pairs = list(
        product(range(-40, 200), [-160, -3, 0, 7, 32, 96, 160, 800, 20_000, 10**15])
    )
    df = spark.createDataFrame(pairs, "part long, whole long")
    expected = [
        (
            (
                numerator,
                denominator,
                float(
                    (Decimal(numerator) / denominator).quantize(Decimal("1e-4"), mode)
                ),
            )
            if denominator
            else (numerator, denominator, None)
        )
        for numerator, denominator in pairs
    ]
    assert (
        values(df.withColumn("r", ratio("part", "whole")), "part", "whole", "r")
        == expected
    )
