"""Helpers for collecting Spark results and comparing them with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokewise.plain_sql import get_reference_sql
from spokewise.sources.tables import TABLE_TYPES, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    conn.sql("SET enable_progress_bar = false")
    for table in TABLE_TYPES:
        path = Path(table_path(str(data_dir), table))
        if path.exists():
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            source = f"read_parquet('{files}', hive_partitioning = false)"
            conn.sql(f"CREATE VIEW {table} AS SELECT * FROM {source}")
    return conn


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(get_reference_sql(query_name)).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [
        tuple(row.values())
        for row in collect_records(df.select(*columns).orderBy(*columns))
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under `directory` to its modification time."""
    files = [path for path in Path(directory).rglob("part-*") if path.is_file()]
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        f'"{name}"' for name in table.column_names if name not in float_columns
    ]
    sort_keys += [f'round("{name}", 7)' for name in float_columns]
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    return conn.from_arrow(table).order(", ".join(sort_keys)).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual, expected = (
        _sort_for_comparison(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            is_equal &= pc.equal(
                actual_col.is_null(), expected_col.is_null()
            ).to_numpy()
        elif actual_col.equals(expected_col):
            continue
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
