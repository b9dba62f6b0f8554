"""Running numpy and Arrow code in Spark's Python workers, within bounded memory."""

from collections.abc import Callable, Iterator
from re import Pattern
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spokewise.session import add_package_to_worker_path

SLICE_BYTES = 2 * 2**20


def iter_slices(values: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """All values in order, in runs of at most `most_bytes` or of one value."""
    if len(values) <= 1 or values.nbytes <= most_bytes:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2], most_bytes)
        yield from iter_slices(values[len(values) // 2 :], most_bytes)


def make_arrow_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """A column function that hands `compute` at most `slice_bytes` of values, or one, at a time."""
    add_package_to_worker_path(SparkSession.active())

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_slices(batch, slice_bytes))

    in_slices.__name__ = compute.__name__
    return F.arrow_udf(in_slices, result_type)


def iter_segments(
    text: AnyStr, boundary: Pattern | None, length: int
) -> Iterator[AnyStr]:
    """Cut a text at the first `boundary` after every `length` characters, dropping the match."""
    start = 0
    while boundary and (cut := boundary.search(text, start + length)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]
