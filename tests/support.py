"""Comparing results with SQL and with expected rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "flat_sessions",
    "raw_sessions",
    "audience",
    "visitor_scores",
    "backtest_scores",
    "playbook",
)


def get_sample_data_dir(scale: str) -> str:
    """The sample tables of one scale, such as ``sf0.01``, or their ``odd`` copy with nulls."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view of every table in a data folder."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def get_latest_stage_path(output_dir: Path | str, stage: str) -> Path:
    """The folder of a stage's latest write."""
    return max(Path(output_dir, stage).glob("v*"))


def _normalize_column(values: pa.ChunkedArray) -> pa.ChunkedArray:
    """The values in a sortable type that both engines share."""
    if pa.types.is_list(values.type):
        return pc.binary_join(values.cast(pa.list_(pa.string())), "\x1f")
    if pa.types.is_integer(values.type) or pa.types.is_timestamp(values.type):
        return values.cast(pa.int64())
    return values


def _sort_table(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    plain = pa.table(
        [_normalize_column(values) for values in table.columns], table.column_names
    )
    fields = sorted(plain.schema, key=lambda field: pa.types.is_floating(field.type))
    return plain.sort_by([(field.name, "ascending") for field in fields])


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> pa.ChunkedArray:
    if pa.types.is_floating(expected.type):
        allowed = pc.add(pc.multiply(pc.abs(expected), 1e-8), 1e-10)
        same = pc.less_equal(pc.abs(pc.subtract(actual, expected)), allowed)
    else:
        same = pc.equal(actual, expected)
    return pc.coalesce(same, pc.and_(actual.is_null(), expected.is_null()))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """The same columns and the same rows in any order; fractions may differ by rounding noise."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema, set(actual.schema) ^ set(expected.schema)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        row = pc.index(_values_match(actual[name], expected[name]), False).as_py()
        assert (
            row < 0
        ), f"{name} of {actual[0][row]}: {actual[name][row]} != {expected[name][row]}"


def collect_column(frame: DataFrame, name: str, order_by: str | None = None) -> list:
    """One column's values, in the frame's order or sorted by another column."""
    ordered = frame.orderBy(order_by) if order_by else frame
    return [row[0] for row in ordered.select(name).collect()]


def collect_by_key(frame: DataFrame, *keys: str) -> dict:
    """The rows by their key, which must be unique."""
    rows = frame.collect()
    result = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(result) == len(rows)
    return result
