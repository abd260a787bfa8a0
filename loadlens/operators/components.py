"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    every,
    posexplode,
    when,
    xxhash64,
)

from loadlens.operators.skew import salted_join
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import materialize_with_metrics


def find_connected_components(edges: DataFrame, *keys: str) -> DataFrame:
    """Return one edge from each ``node`` to the smallest node in its component, ``low``.

    Input edges must point from ``node`` to a smaller ``low``. The smallest node itself gets no
    row. Rows with different ``keys`` belong to different graphs. Each step is a min aggregation
    and a join that salts hub nodes, so no task holds a whole component, and the number of steps
    grows only logarithmically with component size.
    """
    edges = edges.select(*keys, "node", "low")
    while True:
        edges, metrics = materialize_with_metrics(edges.distinct(), edges=count("*"))
        if not metrics["edges"]:
            return edges
        converged, hub_hashes = _check_convergence_and_hubs(
            edges, keys, metrics["edges"]
        )
        if converged:
            return edges
        edges = _small_star(_large_star(edges, keys, hub_hashes), keys, hub_hashes)


def _check_convergence_and_hubs(
    edges: DataFrame, keys: Sequence[str], num_edges: int
) -> tuple[bool, list[int]]:
    """Return whether the graph has converged to stars, and the hashes of its hub nodes.

    The graph has converged when every source node has degree 1. A hub has more than one task's
    share of the edges, so there are fewer than two hubs per task.
    """
    num_tasks = num_shuffle_partitions(edges.sparkSession)
    degree = col("degree")
    endpoints = edges.select(
        *keys, posexplode(array("node", "low")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    hub_hash = when(
        degree > max(num_tasks, num_edges / num_tasks), xxhash64(*keys, "end")
    )
    return degrees.agg(
        every((col("side") == 1) | (degree == 1)), collect_list(hub_hash)
    ).first()


def _large_star(
    edges: DataFrame, keys: Sequence[str], hub_hashes: list[int]
) -> DataFrame:
    """Redirect each edge to the minimum of its lower endpoint and that endpoint's neighbours."""
    min_neighbours = _min_neighbours(edges, keys).withColumnRenamed("node", "low")
    joined = salted_join(
        edges, min_neighbours, [*keys, "low"], "node", hub_hashes, "left"
    )
    return joined.select(*keys, "node", coalesce("lowest", "low").alias("low"))


def _small_star(
    edges: DataFrame, keys: Sequence[str], hub_hashes: list[int]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    low, lowest = col("low"), col("lowest")
    node = when(low == lowest, col("node")).otherwise(low)
    joined = salted_join(
        edges, _min_neighbours(edges, keys), [*keys, "node"], "low", hub_hashes
    )
    return joined.select(*keys, node.alias("node"), lowest.alias("low"))


def _min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("low").alias("lowest"))
