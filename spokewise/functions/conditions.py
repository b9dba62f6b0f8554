"""Helpers for rules expressed as ordered lists of conditions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[object, Column]], otherwise: object = None
) -> Column:
    """Return the value of the first matching (value, condition) pair. Null conditions never match."""
    case_expr = None
    for value, condition in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def all_matches(cases: Iterable[tuple[object, Column]]) -> Column:
    """Return an array of the values of all matching (value, condition) pairs, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, value) for value, condition in cases])
    )


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))
