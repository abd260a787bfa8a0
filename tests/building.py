"""Helpers for building small input tables and files in tests."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadlens.settings import CPU_USER
from loadlens.sources.tables import SCHEMAS

# Noon in Tehran during standard time (UTC+03:30).
NOON = datetime(2023, 1, 10, 8, 30, tzinfo=UTC)

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_ROWS_PER_FILE = 4000


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append rows to the Parquet tables in ``data_dir``. New tables with no rows are left empty."""
    for name, schema_ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        path = data_dir / f"{name}.parquet"
        if rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            for start in range(0, len(rows) or 1, _ROWS_PER_FILE):
                batch = _make_arrow_table(
                    rows[start : start + _ROWS_PER_FILE], schema_ddl
                )
                pq.write_table(
                    batch, path / f"part-{len(list(path.iterdir())):03d}.parquet"
                )
    return str(data_dir)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(rows, schema_ddl), schema_ddl)


def write_files(base_dir: Path, files: Mapping[str, str]) -> None:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def on_clock(seconds: float) -> datetime:
    """Return the naive Tehran local time ``seconds`` after ``NOON``."""
    return datetime(2023, 1, 10, 12) + timedelta(seconds=seconds)


def make_point(
    seconds: float,
    value: float | None,
    host: str | None = "h1",
    measurement: str = CPU_USER,
    db: str = "lab",
    lag: float = 1,
) -> tuple:
    return host, db, measurement, at(seconds), value, at(seconds + lag)


def make_target(
    target_id: int, pattern: str, alias: str | None = None, db: str = "lab"
) -> tuple:
    return target_id, "tsdb.invalid:8000", db, pattern, alias


def make_stage_line(
    stage: str, launched_at: object, completed_at: object, operations: object = 100
) -> str:
    """Build the CSV line for one stage of a result log."""
    fields = ["N/A"] * 25
    fields[:6] = stage, "label", "read", str(operations), "0", "12.5"
    fields[21], fields[24] = f"launching @ {launched_at}", f"completed @ {completed_at}"
    return ",".join(fields)


def _make_arrow_table(rows: Sequence[tuple], schema_ddl: str) -> pa.Table:
    schema = pa.schema(
        [(name, _TYPES[dtype]) for name, dtype in map(str.split, schema_ddl.split(","))]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
