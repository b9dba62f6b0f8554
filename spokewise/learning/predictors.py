"""One-hour-ahead models of each station's bike count and stockout risk.

Both models are trained on history up to a cutoff one day before the latest poll, and then score
the readings after it. To avoid leakage, features use no data later than the reading or, for station
seasonality, than the cutoff. Station id is not a feature, so new stations are scored like any other.
"""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    OFF_PEAK,
    ONE_DAY,
    LocalTime,
)
from spokewise.operators.timeline import (
    ZERO_OFFSET,
    any_between,
    drop_overlap_rows,
    sum_between,
    window_up_to,
)
from spokewise.reports.readings import get_sliced_readings
from spokewise.schemas import BIKES_COL, DOCKS_COL, POLL_TIME_COL, STATION_COL
from spokewise.settings import DEFAULT_SETTINGS, FULL_HISTORY_SETTINGS, Settings
from spokewise.sources.scratch import checkpoint_rows
from spokewise.sources.sinks import Layout, publish_job_table
from spokewise.sources.tables import read_lookback_snapshots, get_run_time

SCORING_WINDOW = ONE_DAY
HORIZON = HOUR
# The forecast target is the latest reading between this offset and the horizon.
MIN_TARGET_OFFSET = 45 * MINUTE
# The trend sums the poll intervals that end within this window: four, regardless of jitter.
TREND_WINDOW = 55 * MINUTE
# A small L2 penalty keeps the fit well defined with collinear features or separable classes.
_RIDGE_PENALTY = 1e-4
# Training usually converges within 20 iterations. Reaching this limit raises an error.
_MAX_ITERATIONS = 1_000


def training_cutoff(spark: SparkSession, data_dir: str, settings: Settings) -> datetime:
    return get_run_time(spark, data_dir, settings) - SCORING_WINDOW


def examples(
    snapshots: DataFrame, cutoff: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return readings with features, labels and a `part` column set to 'train' or 'score'.

    A reading is used for training only if its horizon ends by the cutoff. `habit` is the station's
    mean hourly change for that hour and day type, shrunk toward zero when there are few samples.
    For training rows, `habit` excludes the row's own day to avoid target leakage.
    """
    lookback = (STATION_COL, -TREND_WINDOW, ZERO_OFFSET)
    lookahead = (STATION_COL, ZERO_OFFSET, HORIZON)
    is_empty = F.col(BIKES_COL) == 0
    has_target = any_between(
        F.lit(True), STATION_COL, MIN_TARGET_OFFSET - MICROSECOND, HORIZON
    )
    windowed_df = get_sliced_readings(snapshots, TREND_WINDOW, HORIZON).withColumns(
        {
            "last_change": F.coalesce("bikes_change", F.lit(0)),
            "trend": sum_between("bikes_change", *lookback),
            "was_empty": any_between(is_empty, *lookback),
            "actual_bikes": F.when(
                has_target, F.last(BIKES_COL).over(window_up_to(STATION_COL, HORIZON))
            ),
            "emptied": F.when(
                any_between(F.lit(True), *lookahead), any_between(is_empty, *lookahead)
            ),
        }
    )

    local_time = LocalTime(POLL_TIME_COL, settings.time_zone)
    is_training = F.col(POLL_TIME_COL) <= F.lit(cutoff - HORIZON)
    is_scoring = F.col(POLL_TIME_COL) > F.lit(cutoff)
    examples_df = drop_overlap_rows(windowed_df).withColumns(
        {
            "part": F.when(is_training, "train").when(is_scoring, "score"),
            "known_change": F.when(
                is_training, F.col("actual_bikes") - F.col(BIKES_COL)
            ),
            "is_weekend": local_time.is_weekend,
            "hour": local_time.hour,
            "day": F.unix_date(local_time.date),
            "is_rush": ~local_time.is_weekend & (local_time.time_period != OFF_PEAK),
        }
    )
    group_keys = [STATION_COL, "is_weekend", "hour"]
    daily_df = examples_df.groupBy(*group_keys, "day").agg(
        F.zeroifnull(F.sum("known_change")).alias("total"),
        F.count("known_change").alias("cases"),
    )
    total_change, num_samples = (
        F.sum(name).over(Window.partitionBy(*group_keys)) for name in ("total", "cases")
    )
    seasonality_df = daily_df.select(
        *group_keys,
        "day",
        ((total_change - F.col("total")) / (num_samples - F.col("cases") + 2)).alias(
            "on_other_days"
        ),
        (total_change / (num_samples + 2)).alias("on_all_days"),
    )
    seasonal_change = F.when(is_training, F.col("on_other_days")).otherwise(
        F.col("on_all_days")
    )
    return (
        examples_df.dropna(subset=["part"])
        .join(seasonality_df, [*group_keys, "day"])
        .withColumn("habit", seasonal_change)
    )


def _split_train_score(
    spark: SparkSession, data_dir: str, settings: Settings, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    cutoff = training_cutoff(spark, data_dir, settings)
    examples_df = examples(
        read_lookback_snapshots(spark, data_dir, settings), cutoff, settings
    )
    common_columns = (
        STATION_COL,
        POLL_TIME_COL,
        BIKES_COL,
        DOCKS_COL,
        "last_change",
        "trend",
        "habit",
        "part",
    )
    examples_df = publish_job_table(
        None,
        "examples",
        examples_df.select(*common_columns, *extra_columns),
        Layout(("part",)),
    )
    return examples_df.filter("part = 'train'"), examples_df.filter("part = 'score'")


def _fit(
    estimator: Estimator, training_df: DataFrame, features: list[Column], label: Column
) -> Column | None:
    """Fit a linear model and return it as a column expression, or None without training data.

    Duplicate examples are collapsed into one weighted row, which does not change the fit.
    """
    features = [feature.cast("double") for feature in features]
    feature_names = [f"feature_{i}" for i in range(len(features))]
    examples_df = (
        training_df.select(*features, label.cast("double"))
        .toDF(*feature_names, "label")
        .dropna()
    )
    examples_df = checkpoint_rows(examples_df.groupBy(*examples_df.columns).count())
    if examples_df.isEmpty():
        return None
    assembled_df = examples_df.withColumn(
        "features", array_to_vector(F.array(*feature_names))
    )
    model = estimator.setWeightCol("count").fit(assembled_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(f"the fit has not converged in {_MAX_ITERATIONS} passes")
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def _clamp_bike_change(change: Column) -> Column:
    """Clamp a change in bike count to the station's available bikes and free docks."""
    return F.least(F.greatest(change, -F.col(BIKES_COL)), F.col(DOCKS_COL))


def bikes_forecast_model(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return the last day's readings with forecast and actual bike counts about an hour later."""
    training_df, scoring_df = _split_train_score(
        spark, data_dir, settings, "actual_bikes"
    )
    bikes = F.col(BIKES_COL)
    last_change = F.col("last_change")
    trend = F.col("trend")
    features = [
        F.col(DOCKS_COL) - bikes,
        last_change,
        trend,
        _clamp_bike_change(last_change * 3),
        _clamp_bike_change(trend),
        _clamp_bike_change(F.col("habit")),
    ]
    regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    predicted_change = _fit(
        regression, training_df, features, F.col("actual_bikes") - bikes
    )
    forecast = (
        bikes.cast("double")
        if predicted_change is None
        else bikes + _clamp_bike_change(predicted_change)
    )
    return scoring_df.select(
        STATION_COL,
        POLL_TIME_COL,
        BIKES_COL,
        "actual_bikes",
        forecast.alias("forecast_bikes"),
    )


def stockout_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_HISTORY_SETTINGS
) -> DataFrame:
    """Return the one-hour stockout probability for the last day's readings that have bikes."""
    extra_columns = ("was_empty", "is_rush", "emptied")
    training_df, scoring_df = _split_train_score(
        spark, data_dir, settings, *extra_columns
    )
    bikes = F.col(BIKES_COL)
    features = [
        F.log(bikes),
        F.try_divide(bikes, bikes + F.col(DOCKS_COL)),
        *map(
            F.col, (BIKES_COL, "last_change", "trend", "was_empty", "is_rush", "habit")
        ),
    ]
    classifier = LogisticRegression(maxIter=_MAX_ITERATIONS, regParam=_RIDGE_PENALTY)
    log_odds = _fit(
        classifier, training_df.filter(bikes > 0), features, F.col("emptied")
    )
    risk = 1 / (1 + (bikes if log_odds is None else F.exp(-log_odds)))
    return scoring_df.filter(bikes > 0).select(
        STATION_COL, POLL_TIME_COL, BIKES_COL, "emptied", risk.alias("risk")
    )
