"""Helpers to collect DataFrames and compare them with each other or with reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as tuples (scalars for a single column), sorted ascending, nulls first."""
    tuples = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each table of an extract registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query result, within floating-point tolerance."""
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, ignoring order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables contain the same rows, ignoring order."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert actual.schema == expected.schema, set(actual.schema) ^ set(expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for i, (got, wanted) in enumerate(pairs):
                assert _values_match(got, wanted), (
                    name,
                    _get_row(actual, i),
                    _get_row(expected, i),
                )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    naive_timestamp = pa.timestamp("us")
    types = {
        f.name: naive_timestamp if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    return table.cast(pa.schema(types))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _get_row(table: pa.Table, index: int) -> dict:
    return table.slice(index, 1).to_pylist()[0]
