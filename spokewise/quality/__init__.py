"""Data quality checks on the feeds, landing table and models. They report but never fail a run."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_status() -> Column:
    return F.when(F.col("failures") == 0, "pass").otherwise("fail")
