"""Column expressions shared by the jobs. All run natively in the JVM, without UDFs."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
