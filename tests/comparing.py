"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadlens.sources.tables import SCHEMAS
from loadlens.statements import load_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(load_statement(name)).to_arrow_table()


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    assert_same_table(result_df.toArrow(), run_reference_sql(name, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual.cast(expected.schema))
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: the nulls differ"
    if pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_column(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        index = pc.index(pc.not_equal(actual, expected), True).as_py()
        raise AssertionError(
            f"{name}, row {index}: {actual[index]!r} is not {expected[index]!r}"
        )
