"""Group hosts whose time series are correlated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    countDistinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from loadlens.operators.components import find_connected_components
from loadlens.operators.lookups import Lookup
from loadlens.operators.skew import find_hot_key_hashes, salted_join
from loadlens.settings import GROUP_ROWS, num_shuffle_partitions
from loadlens.storage import materialize
from loadlens.tasks.correlation import TILE_KEYS, link_tiles

_HOSTS_PER_BLOCK = 500
_BUCKETS_PER_SPAN = 4096


def find_correlated_groups(
    levels: DataFrame, min_shared_buckets: int, min_correlation: float
) -> DataFrame:
    """Group the hosts in each db whose ``level`` correlates over their shared ``bucket`` values.

    Each db's hosts are split into blocks, and their time series into spans. A task compares two
    blocks by matrix multiplication, one span at a time, so no row or task holds a full history.
    It returns only a link count and one connecting edge per host, so pairs are never shuffled.
    """
    points = collect_list(struct("bucket", "level"))
    span = floor(col("bucket") / _BUCKETS_PER_SPAN).alias("span")
    segments = materialize(
        levels.groupBy("db", "host", span).agg(
            points["bucket"].alias("buckets"), points["level"].alias("levels")
        )
    )
    block_size = min(
        _HOSTS_PER_BLOCK, GROUP_ROWS.of(levels.sparkSession) // _BUCKETS_PER_SPAN + 2
    )
    num_blocks = ceil(countDistinct("host") / block_size).cast("int").alias("blocks")
    tiles = (
        Lookup.of(segments.groupBy("db").agg(num_blocks))
        .attach(segments, ["db"])
        .withColumn("block", pmod(F.hash("host"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("first_block", least("block", "other"))
        .withColumn("second_block", greatest("block", "other"))
        .repartition(num_shuffle_partitions(levels.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "span")
    )
    find_links = partial(link_tiles, min_shared_buckets, min_correlation)
    links = materialize(
        tiles.mapInArrow(find_links, "db string, host string, links long, first string")
    )
    edges = links.select("db", col("host").alias("node"), col("first").alias("low"))
    components = find_connected_components(
        edges.filter(col("node") != col("low")), "db"
    )
    hosts = (
        links.groupBy("db", "host")
        .agg(F.sum("links").alias("link_count"))
        .join(components.withColumnRenamed("node", "host"), ["db", "host"], "left")
        .withColumn("group_host", coalesce("low", "host"))
    )
    member_counts = components.groupBy("db", col("low").alias("group_host")).count()
    group_size = (coalesce("count", lit(0)) + 1).alias("group_size")
    group_keys = ["db", "group_host"]
    joined = salted_join(
        hosts,
        member_counts,
        group_keys,
        "host",
        find_hot_key_hashes(member_counts, group_keys),
        "left",
    )
    return joined.select("db", "host", "link_count", "group_host", group_size)
