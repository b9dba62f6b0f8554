"""Station status expressions derived from a snapshot's counts, flags and timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column
from spokewise.functions.clock import MINUTE, elapsed
from spokewise.functions.conditions import holds
from spokewise.functions.rounding import half_even_share
from spokewise.schemas import (
    BIKES_COL,
    DOCKS_COL,
    LOW_BIKES_COL,
    LOW_DOCKS_COL,
    POLL_TIME_COL,
    LAST_REPORTED_COL,
    TOTAL_CAPACITY_COL,
)

LOW_PERCENT = 10
LOW_SHARE = LOW_PERCENT / 100
STALE_AFTER_MINUTES = 15


def is_operating() -> Column:
    return F.col("is_installed") & F.col("is_renting")


def has_valid_counts() -> Column:
    return (F.col(BIKES_COL) >= 0) & (F.col(DOCKS_COL) >= 0)


def is_stale(reported_at: ColumnOrName = LAST_REPORTED_COL) -> Column:
    """Return whether the station's report was stale at poll time, or null if it has no timestamp."""
    return elapsed(reported_at, POLL_TIME_COL, MINUTE) > STALE_AFTER_MINUTES


def is_low(share: ColumnOrName, threshold: float = LOW_SHARE) -> Column:
    return holds(as_column(share) < threshold)


def is_low_stock(count_col: str, percent: int | Column = LOW_PERCENT) -> Column:
    """Check whether the bike or dock count is below `percent` of their sum, without rounding."""
    return F.col(count_col) * 100 < (F.col(BIKES_COL) + F.col(DOCKS_COL)) * percent


def derived_columns() -> dict[str, Column]:
    """Return the total capacity, shares and low-stock flags derived from available bikes and docks."""
    total = F.try_add(BIKES_COL, DOCKS_COL)
    bike_share = half_even_share(BIKES_COL, total)
    dock_share = half_even_share(DOCKS_COL, total)
    return {
        TOTAL_CAPACITY_COL: total,
        "availability_pct": bike_share,
        "dock_pct": dock_share,
        LOW_BIKES_COL: is_low(bike_share),
        LOW_DOCKS_COL: is_low(dock_share),
    }


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_cols})
