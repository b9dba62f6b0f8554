"""Reports that rank stations by availability within each poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.stock import is_operating, replace_nan_with_null
from spokewise.operators.joins import broadcast_if_small
from spokewise.operators.running import top_n_per_key, with_rank
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    STATION_COL,
    TOTAL_CAPACITY_COL,
)
from spokewise.settings import FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.tables import read_lookback_snapshots

TOP_N = 5
_AVAILABILITY_COL = "availability_pct"


def _filter_top_n_candidates(df: DataFrame, places: int) -> DataFrame:
    """Prune rows that cannot be in their poll's top or bottom N by availability, without sorting.

    Stations are hashed into N = `places` buckets. A row above every bucket's minimum and below
    every bucket's maximum is outranked by at least N rows in each direction, so it can be dropped.
    """
    bounds = checkpoint_rows(
        df.groupBy(
            F.col(POLL_TIME_COL).alias("poll"),
            F.pmod(F.hash(STATION_COL), F.lit(places)),
        )
        .agg(
            F.min(_AVAILABILITY_COL).alias("least"),
            F.max(_AVAILABILITY_COL).alias("most"),
        )
        .groupBy("poll")
        .agg(
            F.max("least").alias("low"),
            F.min("most").alias("high"),
            F.count("*").alias("lots"),
        )
        .filter(F.col("lots") == places)
    )
    is_prunable = F.expr(
        f"{POLL_TIME_COL} = poll AND {_AVAILABILITY_COL} > low AND {_AVAILABILITY_COL} < high"
    )
    return df.join(broadcast_if_small(bounds), is_prunable, "left_anti")


def rank_emptiest_and_fullest(snapshots: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return each poll's emptiest and fullest operating stations, with `side` and rank `place`."""
    output_cols = (
        STATION_COL,
        "short_name",
        "name",
        BIKES_COL,
        TOTAL_CAPACITY_COL,
        _AVAILABILITY_COL,
    )
    operating_snapshots = snapshots.filter(is_operating()).select(
        POLL_TIME_COL, *output_cols
    )
    candidates = _filter_top_n_candidates(
        operating_snapshots.dropna(subset=[_AVAILABILITY_COL]), places
    ).distinct()
    sort_key_by_side = F.create_map(
        F.lit("emptiest"),
        F.col(_AVAILABILITY_COL),
        F.lit("fullest"),
        -F.col(_AVAILABILITY_COL),
    )
    exploded = candidates.select(
        "*", F.explode(sort_key_by_side).alias("side", "sort_key")
    )
    sort_cols = (
        "sort_key",
        STATION_COL,
        BIKES_COL,
        TOTAL_CAPACITY_COL,
        "short_name",
        "name",
    )
    return top_n_per_key(exploded, [POLL_TIME_COL, "side"], sort_cols, places).select(
        POLL_TIME_COL, "side", "place", *output_cols
    )


def emptiest_and_fullest_stations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_HISTORY_SETTINGS,
    places: int = TOP_N,
) -> DataFrame:
    """Return each poll's emptiest and fullest operating stations, deduplicating identical rows."""
    return rank_emptiest_and_fullest(
        read_lookback_snapshots(spark, data_dir, settings), places
    )


def availability_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Rank every snapshot row within its poll by ascending availability."""
    output_cols = (
        STATION_COL,
        "short_name",
        BIKES_COL,
        DOCKS_COL,
        _AVAILABILITY_COL,
        "dock_pct",
        LOW_BIKES_COL,
        LOW_DOCKS_COL,
    )
    snapshots = replace_nan_with_null(
        read_lookback_snapshots(spark, data_dir, settings).select(
            POLL_TIME_COL, *output_cols
        )
    )
    ranked = with_rank(snapshots, "availability_rank", POLL_TIME_COL, _AVAILABILITY_COL)
    return ranked.select(POLL_TIME_COL, "availability_rank", *output_cols)
