"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(
    data_dir: str | Path, relation_type: str = "VIEW"
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a ``VIEW`` or mutable ``TABLE`` per table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE {relation_type} {path.stem} AS {build_from_clause([str(path)])}"
        )
    return connection


def build_from_clause(paths: list[str]) -> str:
    """Build a FROM clause that reads a table from local Parquet files and directories."""
    local_paths = [Path(path.removeprefix("file:")) for path in paths]
    files = [
        str(file)
        for path in local_paths
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    ]
    return (
        f"FROM read_parquet({files}, union_by_name = true, hive_partitioning = false)"
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that columns, normalised types and rows (in any order) match. Return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = pa.table(connection.sql(sql))
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n  Spark  {actual_row}\n  DuckDB {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, omitting decimal precision because it differs between engines."""
    return [
        (
            field.name,
            (
                f"decimal scale {field.type.scale}"
                if pa.types.is_decimal(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, list)
        ],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
