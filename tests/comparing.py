"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from collections import Counter
from math import nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

DATASETS = (
    "station_list",
    "poll_responses",
    "board_messages",
    "board_history",
    "board_writes",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in DATASETS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
    return connection


def _plain(table: pa.Table) -> tuple[list[str], list[tuple]]:
    """Return the table's normalized column types and its rows as hashable tuples."""
    types, columns = [], []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            types.append("timestamp")
            columns.append(column.cast(pa.int64()).to_pylist())
        elif pa.types.is_list(column.type):
            types.append(f"list of {column.type.value_type}")
            columns.append(
                [None if item is None else tuple(item) for item in column.to_pylist()]
            )
        else:
            types.append(str(column.type))
            columns.append(
                ["NaN" if item != item else item for item in column.to_pylist()]
            )
    return types, list(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation | DataFrame
) -> None:
    """Assert equal column names, types and rows, duplicates included. Only doubles use a tolerance."""
    actual_table = actual.toArrow()
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    assert actual_table.column_names == expected_table.column_names
    (actual_types, actual_rows), (expected_types, expected_rows) = _plain(
        actual_table
    ), _plain(expected_table)
    assert actual_types == expected_types

    def get_exact_values(row: tuple) -> tuple:
        return tuple(
            item
            for item, dtype in zip(row, actual_types, strict=True)
            if dtype != "double"
        )

    def get_double_values(rows: list[tuple]) -> list:
        double_indices = [
            i for i, dtype in enumerate(actual_types) if dtype == "double"
        ]
        sorted_rows = (
            sorted(rows, key=lambda row: repr(get_exact_values(row)))
            if double_indices
            else []
        )
        return [
            nan if row[i] is None else row[i]
            for row in sorted_rows
            for i in double_indices
        ]

    actual_counts = Counter(map(get_exact_values, actual_rows))
    expected_counts = Counter(map(get_exact_values, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows such as {unexpected[:3]}; "
        f"{len(missing)} missing rows such as {missing[:3]}"
    )
    expected_doubles = pytest.approx(
        get_double_values(expected_rows), rel=1e-9, abs=1e-9, nan_ok=True
    )
    assert get_double_values(actual_rows) == expected_doubles
