"""Tests for file and table storage: atomic overwrites, idempotency and path containment."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadlens.operators.combining import Totals
from loadlens.storage import materialize, resolve_output_folder, get_shared_root, staged
from loadlens.tasks import filestore
from tests.building import make_df
from tests.reading import get_query_plan, rows


def add(table, spark, keys, batch_id):
    table.append(
        make_df(spark, [(key, 1) for key in keys], "key int, n bigint"),
        ("test", batch_id),
    )


def test_intermediate_data_is_stored_in_session_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(root.glob("*/rdd-*")) - existing_checkpoints
    assert resolve_output_folder(spark, None, "job").startswith(str(root))
    with staged(materialized_df.withColumn("odd", col("id") % 2), "odd") as staged_df:
        assert rows(staged_df.filter("odd = 1")) == [(1, 1)]
    assert not list(root.glob("staged-*"))


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_sanitize_path_truncates_long_name_keeping_prefix_and_suffix():
    name = filestore.sanitize_path("a" * 200 + "b" * 200)
    assert (len(name), name[:116], name[-116:]) == (255, "a" * 116, "b" * 116)


def test_totals_reaggregate_only_when_duplicate_keys_are_possible(spark):
    totals = Totals(["key"], {"n": "sum"})
    input_df = make_df(
        spark, [(None, 1), (None, 2), (1, 3), (1, 3), (2, None)], "key int, n bigint"
    )
    by_key_df = input_df.groupBy(F.abs("key").alias("key")).agg(F.sum("n").alias("n"))
    finer_grain_df = input_df.groupBy("key", col("n") % 2).agg(F.sum("n").alias("n"))
    for df in (input_df, by_key_df, finer_grain_df):
        assert rows(totals(df)) == [(None, 3), (1, 6), (2, None)]
    for duplicated_df in (
        by_key_df.union(by_key_df),
        by_key_df.crossJoin(spark.range(2)),
    ):
        assert rows(totals(duplicated_df)) == [(None, 6), (1, 12), (2, None)]
    assert rows(totals(by_key_df.limit(0))) == []
    assert get_query_plan(totals(by_key_df)).count(") HashAggregate") == 2
