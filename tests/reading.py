"""Helpers for reading DataFrames, Parquet tables, files and query plans in test assertions."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    return _to_sorted_rows(df.toArrow())


def read_sorted_rows(path: Path, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as sorted rows, without using Spark."""
    return _to_sorted_rows(pq.read_table(path).select(columns))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_file_lines(path: Path) -> list[str]:
    return path.read_text(encoding="utf-8").splitlines()


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
