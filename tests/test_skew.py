"""Tests for hot key detection, skew handling, and broadcast and inlining limits."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from loadlens.operators.lookups import Lookup, cross_join_settings, filter_measurements
from loadlens.operators.ordered import with_running_aggregates, running_sum
from loadlens.operators.skew import compute_key_stats, salted_join, split_by_group_size
from loadlens.settings import GROUP_ROWS, HOT_ROWS
from tests.building import at, make_df
from tests.reading import get_query_plan, rows

ROW_COUNT = 6000


def skewed_df(spark):
    """Return a DataFrame with a third of its rows on key 0 and at most five on any other key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1201 + 1)
    return spark.range(0, ROW_COUNT, 1, 8).select(key.alias("key"), "id")


def get_max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def uncoalesced(cramped):
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    cramped.conf.set("spark.sql.shuffle.partitions", 16)
    yield cramped
    cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    cramped.conf.set(
        "spark.sql.shuffle.partitions", cramped.sparkContext.defaultParallelism
    )


def test_detects_hot_keys_by_row_share_within_floor_and_cap(spark):
    df, key = skewed_df(spark), col("key")
    assert compute_key_stats(df, key, floor=0) == (ROW_COUNT, [0])
    assert compute_key_stats(df, key, floor=ROW_COUNT // 3) == (ROW_COUNT, [])
    assert compute_key_stats(df.filter(key == 0), key, floor=0) == (ROW_COUNT // 3, [0])
    assert compute_key_stats(df.limit(0), key, floor=0) == (0, [])
    assert (
        len(compute_key_stats(df, key, floor=0, cap=1).hot)
        == 2 * spark.sparkContext.defaultParallelism
    )


def test_split_treats_all_groups_as_hot_when_too_many_exceed_cap(spark):
    session = spark.newSession()
    session.conf.set(HOT_ROWS.key, 10)
    assert [df.count() for df in split_by_group_size(skewed_df(session), ["key"])] == [
        4000,
        2000,
    ]
    session.conf.set(GROUP_ROWS.key, 2)
    assert [df.count() for df in split_by_group_size(skewed_df(session), ["key"])] == [
        0,
        ROW_COUNT,
    ]


def test_lookup_is_broadcast_only_within_size_limit(spark, cramped):
    def get_join_plan(session):
        return get_query_plan(
            Lookup.of(session.range(9).toDF("key")).attach(skewed_df(session), ["key"])
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(cramped)


def test_shuffle_join_spreads_duplicate_rows_across_partitions(uncoalesced):
    lookup = Lookup.of(
        uncoalesced.range(2000).select(col("id").alias("key"), -col("id"))
    )
    joined_df = lookup.attach(skewed_df(uncoalesced).drop("id"), ["key"], "left")
    assert joined_df.count() == ROW_COUNT
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 5


def test_salted_join_spreads_hot_key_without_broadcast(uncoalesced):
    lookup_df = uncoalesced.range(1000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(
        skewed_df(uncoalesced), lookup_df, ["key"], "id", how="left"
    )
    assert rows(joined_df) == rows(
        skewed_df(uncoalesced).join(lookup_df, "key", "left")
    )
    assert get_max_partition_rows(
        joined_df
    ) < ROW_COUNT / 5 and "Broadcast" not in get_query_plan(joined_df)


def test_running_aggregates_spread_hot_key_across_partitions(uncoalesced):
    running_df = with_running_aggregates(
        skewed_df(uncoalesced), ["key"], ["id"], {"n": running_sum(lit(1))}
    )
    assert get_max_partition_rows(running_df.filter("n > 0")) < ROW_COUNT / 10


def test_cross_join_settings_preserves_values_and_avoids_cartesian_plan(either):
    settings = [
        (None, None),
        ('a "b"\\ \n ü', at(0.000001)),
        ('a "b"\\ \n ü', at(0.000001)),
    ]
    joined_df = cross_join_settings(
        either.range(3), make_df(either, settings, "text string, ts timestamp")
    )
    assert rows(joined_df) == [(i, *setting) for i in range(3) for setting in settings]
    assert "Cartesian" not in get_query_plan(joined_df)
    assert "NestedLoop" not in get_query_plan(joined_df)


def test_measurement_listed_twice_does_not_duplicate_rows(either):
    samples_df = make_df(either, [("a",), ("b",), ("b",)], "measurement string")
    allowlist_df = make_df(either, [("b",), ("b",), ("c",)], "measurement string")
    assert rows(filter_measurements(samples_df, allowlist_df)) == [("b",), ("b",)]
