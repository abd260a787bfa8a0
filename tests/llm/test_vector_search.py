"""Vector search meets its recall target against brute force, with exact scores in rank order."""

import numpy as np
import pytest

from loadlens.llm import vector_search
from loadlens.llm.dimension_scan import build_block_tests, prune_candidates
from loadlens.llm.queries import nearest_embeddings
from loadlens.llm.vector_index import build_index
from loadlens.llm.vector_search import SearchConfig, search
from loadlens.llm.vectors import normalize_rows
from tests.llm.corpora import make_embeddings, read_table_rows
from tests.reading import rows


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate ranks and scores, then return recall@k. Row ``n`` of ``vectors`` has ID ``n``."""
    assert [row[:2] for row in results] == [
        (vec_id, rank + 1) for vec_id in query_ids for rank in range(k)
    ]
    hits = 0
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = zip(*results[i * k : i * k + k], strict=True)
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        np.testing.assert_allclose(scores, exact_scores[list(ids)], rtol=1e-12)
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / len(results)


def test_prunes_most_candidates_early_and_retains_nearly_all_close_ones():
    rng = np.random.default_rng(0)
    queries, candidates = normalize_rows(rng.standard_normal((2, 400, 128))).astype(
        np.float32
    )
    distances = 2 - 2 * queries @ candidates.T
    block_tests = build_block_tests(128, 1e-3)
    max_distances = np.full_like(distances, 1.2)
    assert (
        len(prune_candidates(queries, candidates.T, max_distances, block_tests[:4])[0])
        < 0.15 * distances.size
    )
    assert (
        len(prune_candidates(queries, candidates.T, distances, block_tests)[0])
        > 0.99 * distances.size
    )


def test_maintains_recall_with_varying_norms_and_heavily_duplicated_vector(
    either, monkeypatch
):
    monkeypatch.setattr(vector_search, "_QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, 40))[rng.integers(0, 30, 3000)]
    vectors = (centroids + rng.standard_normal((3000, 40))) * rng.lognormal(
        0, 0.3, (3000, 1)
    )
    vectors[::3] = vectors[0]
    df = make_embeddings(
        either, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    index = build_index(df, segment_rows=300)
    assert index.sizes.sum() == 3000 and index.spans.max() >= 4
    results = rows(search(index, df.filter("vec_id % 20 = 0"), 10))
    assert validate_and_compute_recall(results, vectors, range(0, 3000, 20), 10) > 0.93


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    records = [(10 + i, vector, None) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1, 1], 0)
    ]
    records += [(1, [1, 0], 0), (3, [2, 5], 0), (2, [2, -5], 0), *[(4, [-1, 0], 0)] * 2]
    df = make_embeddings(spark, records)
    index = build_index(df)
    assert rows(
        search(index, df.filter("vec_id NOT IN (2, 3)"), 20, SearchConfig(probes=1))
    ) == [
        *[(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1), (1, 4, 4, -1)],
        *[(4, 1, 1, -1), (4, 2, 2, -2), (4, 3, 3, -2)],
    ]
    empty_df = make_embeddings(spark, [])
    assert (
        rows(search(index, empty_df, 5))
        == rows(search(build_index(empty_df), df, 5))
        == []
    )
    single_row_df = make_embeddings(spark, [(1, [1.0], 0)])
    assert rows(search(build_index(single_row_df), single_row_df, 5)) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_meets_recall_target_on_embeddings_table(spark, data_root, scale):
    records = sorted(
        read_table_rows(data_root / scale, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in records])
    results = rows(nearest_embeddings(spark, str(data_root / scale)))
    assert (
        validate_and_compute_recall(results, vectors, range(0, len(records), 20), 20)
        > 0.93
    )
