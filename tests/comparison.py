"""Compare Spark results against DuckDB results computed from the same Parquet files."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = _rows(actual, exact_columns)
    expected_rows = _rows(expected, exact_columns)
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not unexpected and not missing, (
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}; "
        f"{missing.total()} rows missing, such as {list(missing)[:3]}"
    )
    if float_columns:
        expected_by_key = dict(
            zip(expected_rows, _rows(expected, float_columns), strict=True)
        )
        assert len(expected_by_key) == len(
            expected_rows
        ), "rows with doubles need a key"
        for key, values in zip(actual_rows, _rows(actual, float_columns), strict=True):
            assert all(
                map(_is_close, values, expected_by_key[key])
            ), f"{key}: {values} instead of {expected_by_key[key]}"


def _is_close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_type_name(field.type)}' for field in data_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _rows(table: pa.Table, column_names: list[str]) -> list[tuple]:
    columns = [table[name] for name in column_names]
    return list(zip(*(_column_values(column) for column in columns), strict=True))


def _column_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64()).to_pylist()
        )
    if pa.types.is_nested(column.type):
        return [repr(value) for value in column.to_pylist()]
    return column.to_pylist()
