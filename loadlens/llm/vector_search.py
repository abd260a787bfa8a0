"""Approximate maximum inner product search for query batches of any size."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from loadlens.llm.batches import (
    Batches,
    to_list_array,
    list_offsets,
    ranges,
    run_bounds,
)
from loadlens.llm.dimension_scan import TopKCandidates, build_block_tests, scan_list
from loadlens.llm.vector_index import (
    VectorIndex,
    sample_by_hash,
    decode_inverted_list,
    select_valid_vectors,
)
from loadlens.llm.vectors import to_matrix
from loadlens.operators.lookups import Lookup
from loadlens.settings import num_shuffle_partitions
from loadlens.storage import materialize, materialize_with_metrics

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]

# Scan the nearest lists first to get a score threshold for pruning the remaining lists.
_INITIAL_PROBES = 2
_QUERIES_PER_TASK = 4096
_ROUTING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Settings that trade search cost against recall.

    Unless ``probes`` fixes the number of lists per query, up to ``trial_queries`` queries are run
    by brute force, and enough lists are probed to reach the target ``recall`` on them. A pruning
    test discards a true neighbour with probability at most ``significance``.
    """

    recall: float = 0.97
    probes: int | None = None
    trial_queries: int = 200
    significance: float = 1e-3


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top ``k`` found per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``. The score is the inner product of the original
    vectors in double precision, and ties go to the smaller id. A query never matches its own id,
    and matches all other vectors if there are fewer than ``k``.

    Query rows that ``build_index`` would skip are ignored. Queries are deduplicated by id, keeping
    the smallest vector. An empty index or query set returns no rows. Other columns are ignored.
    """
    valid_queries = select_valid_vectors(queries).filter(
        size("vector") == len(index.rotation)
    )
    valid_queries, metrics = materialize_with_metrics(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector")),
        count=count("*"),
    )
    if not metrics["count"] or not index.sizes.any():
        return _select_top_k(
            queries.sparkSession.createDataFrame([], _RESULT_SCHEMA), k
        )
    num_probes = config.probes or _estimate_num_probes(
        index,
        sample_by_hash(valid_queries, metrics["count"], config.trial_queries),
        k,
        config.recall,
    )
    initial_queries = valid_queries.withColumn("floor", lit(None).cast("double"))
    initial_probes = min(_INITIAL_PROBES, num_probes)
    initial_top_k = materialize(
        _select_top_k(
            _scan_segments(
                index,
                _route_queries(index, initial_queries, 0, initial_probes, k),
                k,
                config,
            ),
            k,
        )
    )
    min_scores = (
        initial_top_k.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "floor")
    )
    remaining_requests = _route_queries(
        index,
        valid_queries.join(min_scores, "id", "left"),
        initial_probes,
        num_probes,
        k,
    )
    return _select_top_k(
        initial_top_k.drop("rank").union(
            _scan_segments(index, remaining_requests, k, config)
        ),
        k,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(score_window))
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", *candidates.columns[1:]
    )


def _probe_order(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-vectors @ centroids.T, axis=1, kind="stable")


def _estimate_num_probes(
    index: VectorIndex, trial_queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall`` by brute-force search on ``trial_queries``."""
    query_ids = trial_queries["id"].to_numpy()
    vectors = to_matrix(trial_queries["vector"])

    def search_brute_force(batches: Batches) -> Batches:
        top_scores = np.full((len(vectors), k), -np.inf)
        for encoded in (row for batch in batches for row in batch.to_pylist()):
            ids, members, _ = decode_inverted_list(encoded)
            scores = np.where(query_ids[:, None] == ids, -np.inf, vectors @ members.T)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(scores, top_indices, axis=1)
            top_scores = np.sort(np.hstack([top_scores, scores]), axis=1)[:, -k:]
            query_idx, rank = np.nonzero(
                (scores >= top_scores[:, :1]) & (scores > -np.inf)
            )
            candidates = [
                query_idx,
                ids[top_indices[query_idx, rank]],
                scores[query_idx, rank],
            ]
            list_ids = np.full(len(query_idx), encoded["list"])
            yield pa.record_batch([*candidates, list_ids], [*_RESULT_COLUMNS, "list"])

    ground_truth = _select_top_k(
        index.lists.mapInArrow(search_brute_force, f"{_RESULT_SCHEMA}, list long"), k
    ).toArrow()
    probe_ranks = np.argsort(_probe_order(vectors, index.centroids), axis=1)
    required_ranks = probe_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return (
        1 + int(np.quantile(required_ranks, recall, method="higher"))
        if len(required_ranks)
        else 1
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, start: int, stop: int, k: int
) -> DataFrame:
    """Return a row per query and ``segment``, with its ``lists`` for probes ``start`` to ``stop``.

    The initial probes are extended until their lists hold enough vectors to fill the results.
    """
    centroids = index.centroids
    sizes = index.sizes
    first_segments = index.firsts
    spans = index.spans

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        order = _probe_order(to_matrix(batch["vector"]), centroids)
        vectors_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probe_rank = np.where(vectors_before > 2 * k, np.arange(len(sizes)), 0)
        query_idx, probe_idx = np.nonzero((probe_rank >= start) & (probe_rank < stop))
        list_ids = order[query_idx, probe_idx]
        segment_ids = ranges(first_segments[list_ids], spans[list_ids])
        query_idx = np.repeat(query_idx, spans[list_ids])
        list_ids = np.repeat(list_ids, spans[list_ids])
        request_keys = segment_ids * len(batch) + query_idx
        request_order = np.argsort(request_keys)
        bounds = run_bounds(request_keys[request_order])
        first_indices = request_order[bounds[:-1]]
        routed = batch.take(query_idx[first_indices]).append_column(
            "segment", pa.array(segment_ids[first_indices])
        )
        return routed.append_column(
            "lists", to_list_array(list_ids[request_order], bounds)
        )

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            offsets = range(0, len(batch), _ROUTING_BATCH_SIZE)
            yield from (
                route_batch(batch.slice(offset, _ROUTING_BATCH_SIZE))
                for offset in offsets
            )

    return queries.mapInArrow(
        route_batches,
        f"{queries.schema.toNullable().toDDL()}, segment long, lists array<long>",
    )


def _scan_segments(
    index: VectorIndex, requests: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    """Cogroup and scan each segment with its queries, replicating hot segments per salt (``lane``)."""
    rotation = index.rotation
    block_tests = build_block_tests(len(index.rotation), config.significance)

    def scan_segment(queries: pa.Table, lists: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table(
                [queries["id"], queries["id"], queries["floor"]], _RESULT_COLUMNS
            )
        min_scores = queries["floor"].fill_null(-np.inf)
        probed_lists = queries["lists"].combine_chunks()
        vectors = to_matrix(queries["vector"])
        top_k = TopKCandidates(
            queries["id"].to_numpy(), vectors, min_scores.to_numpy(), k
        )
        query_idx = np.repeat(
            np.arange(len(queries)), np.diff(list_offsets(probed_lists))
        )
        for encoded in lists.sort_by("list").to_pylist():
            if len(
                list_query_idx := query_idx[
                    probed_lists.flatten().to_numpy() == encoded["list"]
                ]
            ):
                scan_list(
                    top_k,
                    list_query_idx,
                    decode_inverted_list(encoded),
                    rotation,
                    block_tests,
                )
        filled = np.nonzero(top_k.scores > -np.inf)
        return pa.table(
            [top_k.query_ids[filled[0]], top_k.ids[filled], top_k.scores[filled]],
            _RESULT_COLUMNS,
        )

    requests, group_keys = materialize(requests), ("segment", "lane")
    num_salts = ceil(count("*") / _QUERIES_PER_TASK).alias("lanes")
    salt_counts = Lookup.of(requests.groupBy("segment").agg(num_salts))
    sides = (
        salt_counts.attach(df, ["segment"])
        .withColumn("lane", salt)
        .repartition(num_shuffle_partitions(requests.sparkSession), *group_keys)
        .groupBy(*group_keys)
        for df, salt in (
            (requests, pmod(F.hash("id"), "lanes")),
            (index.lists, explode(sequence(lit(0), col("lanes") - 1))),
        )
    )
    return next(sides).cogroup(next(sides)).applyInArrow(scan_segment, _RESULT_SCHEMA)
