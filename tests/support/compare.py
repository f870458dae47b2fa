"""Helpers for comparing Spark results with DuckDB and with each other, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crewledger.sources.schemas import SCHEMAS


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is given."""
    rows = sorted(_to_tuples(df.select(*columns) if columns else df), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, counting duplicates. Doubles use a tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_counts = Counter(_to_tuples(actual))
    expected_counts = Counter(_to_tuples(expected))
    unexpected = sorted(
        (actual_counts - expected_counts).elements(), key=_sort_key_without_doubles
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_sort_key_without_doubles
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return [_to_hashable(row) for row in _as_arrow(table).to_pylist()]


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (True, [_sort_key(item) for item in value])
    return (value is not None, value)


def _sort_key_without_doubles(row: tuple):
    return _sort_key(
        tuple(None if isinstance(value, float) else value for value in row)
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
