"""Tests that rows are split into batches without buffering a task's input in memory."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif

from loadlens.plans.loading.points import upsert_points
from loadlens.storage import staged
from tests.building import at, make_point, write_tables
from tests.comparing import assert_matches_reference_sql
from tests.reading import rows, read_sorted_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def small_sorts(spark):
    """Force any sort of more than 3,000 rows to spill to disk."""
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "3000")
    yield
    conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")


def test_upsert_batches_input_without_spilling(
    spark, tmp_path, small_sorts, task_total
):
    points = [
        make_point(i + i % 2 * SECONDS_PER_DAY, i, f"h{i % 7}") for i in range(8000)
    ]
    data_dir = write_tables(tmp_path, points=points)
    assert_matches_reference_sql(
        upsert_points(spark, data_dir), "upsert_points", data_dir
    )
    assert task_total("diskBytesSpilled") == 0


def test_upsert_accepts_null_db_or_measurement_and_quarantines_all_invalid_rows(
    spark, tmp_path
):
    valid = [
        make_point(0, 1, db=None),
        make_point(0, 2, measurement=None),
        make_point(0, 3, "", ""),
    ]
    correction = make_point(0, 0.5, db=None, lag=SECONDS_PER_DAY)
    rejected = [make_point(0, 4, None), make_point(0, None)]
    data_dir = write_tables(
        tmp_path / "data", points=[*valid, correction, *rejected] * 2
    )
    upserted_df = upsert_points(spark, data_dir, str(tmp_path))
    assert rows(upserted_df.select("value", "ts")) == [
        (0.5, at(0)),
        (2, at(0)),
        (3, at(0)),
    ]
    assert read_sorted_rows(tmp_path / "rejected_points", "value") == [
        (None,),
        (None,),
        (4,),
        (4,),
    ]


@pytest.mark.parametrize("count", [0, 3, 200])
def test_staging_preserves_rows_and_session_conf_for_any_batch_count(spark, count):
    batch = nullif(col("id") % 40, lit(0))
    df = spark.range(0, count, 1, 1).withColumn("batch", batch)
    original_conf = spark.conf.getAll
    with staged(df, "batch") as staged_df:
        assert rows(staged_df) == rows(df)
        assert spark.conf.getAll == original_conf


def test_staged_write_does_not_leak_conf_changes_to_other_threads(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    conf_snapshots = []

    def parquet_spy(writer, path):
        conf_snapshots.append(spark.conf.getAll)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with staged(spark.range(4).withColumn("odd", col("id") % 2), "odd"):
        assert conf_snapshots == [spark.conf.getAll]
