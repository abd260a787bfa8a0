"""Spherical cap filters find the same pairs as brute force and count each pair once."""

from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadlens.llm import linking
from loadlens.llm.cap_filters import design_filters
from loadlens.llm.queries import embedding_groups
from loadlens.llm.vector_duplicates import find_vector_duplicates
from loadlens.llm.vectors import normalize_rows
from tests.comparing import assert_same_table
from tests.llm.corpora import connected_components, make_embeddings, run_reference_sql
from tests.reading import rows

NAN, INF = float("nan"), float("inf")


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to the unit ``vectors``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_vectors_with_duplicates(dimension):
    """Generate pairs on both sides of the threshold and a large, loose cluster with exact copies."""
    rng = np.random.default_rng(dimension)
    base = normalize_rows(rng.standard_normal((100, dimension)))
    cluster = rotate_vectors(base[[0] * 120], rng.uniform(0.94, 0.999, 120), rng)
    pairs = rotate_vectors(base, np.resize([0.9301, 0.9299, 0.99], 100), rng)
    vectors = np.vstack([base, 7 * pairs, cluster, cluster[rng.integers(0, 5, 40)]])
    labels = [int(rng.random() < 0.1) for _ in vectors]
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.tolist(),
            labels,
            strict=True,
        )
    )


def test_list_decoding_matches_exhaustive_filter_evaluation():
    filters = design_filters(64, 20, 0.93, 1e-2, seed=0)
    vectors = np.random.default_rng(1).standard_normal((30, 64))
    filter_ids, offsets = filters.passed(vectors)
    for i, rotated in enumerate(normalize_rows(vectors) @ filters.rotation):
        projections = [
            reduce(
                np.add.outer,
                [
                    codebook @ rotated[dims]
                    for codebook, dims in zip(*code, strict=True)
                ],
            )
            for code in zip(filters.books, filters.orders, strict=True)
        ]
        expected = np.flatnonzero(np.array(projections) >= filters.height)
        assert sorted(filter_ids[offsets[i] : offsets[i + 1]]) == expected.tolist()


@pytest.mark.parametrize(
    ("dimension", "count"), [(3, 100), (64, 50_000), (300, 10**10)]
)
def test_pairs_at_threshold_share_a_filter_and_orthogonal_pairs_rarely_do(
    dimension, count
):
    filters = design_filters(dimension, count, 0.93, 1e-5, seed=0)
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.standard_normal((1000, dimension)))

    def count_collisions(cosine):
        matches = map(filters.passed, (vectors, rotate_vectors(vectors, cosine, rng)))
        filter_lists = (
            np.split(filter_ids, offsets[1:-1]) for filter_ids, offsets in matches
        )
        return sum(
            len(np.intersect1d(*pair)) > 0 for pair in zip(*filter_lists, strict=True)
        )

    assert count_collisions(0.93) == 1000 and count_collisions(0.0) < 10


@pytest.mark.parametrize(
    ("dimension", "block_vectors"), [(64, 1024), (64, 16), (3, 64)]
)
def test_synthetic_duplicate_groups_match_brute_force(spark, dimension, block_vectors):
    records = sorted(make_vectors_with_duplicates(dimension))
    ids, vectors, labels = map(np.array, zip(*records, strict=True))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    group_ids = connected_components(ids.tolist(), lambda *pair: adjacency[pair])
    df = make_embeddings(spark, records)
    result_df = find_vector_duplicates(df, 0.93, "label", block_vectors=block_vectors)
    assert rows(result_df) == [
        (i, adjacency[i].sum() - 1, group_ids[i], group_ids[i] == i) for i in group_ids
    ]


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_inputs = []
    deal_tiles = linking.deal_tiles
    cluster = rotate_vectors(normalize_rows(np.ones((2000, 64))), 0.999, rng)
    monkeypatch.setattr(
        linking,
        "deal_tiles",
        lambda *args: tile_inputs.append(args[0]) or deal_tiles(*args),
    )
    df = make_embeddings(
        spark, [(i, vector, 0) for i, vector in enumerate(cluster.tolist())]
    )
    assert rows(find_vector_duplicates(df)) == [
        (i, 1999, 0, i == 0) for i in range(2000)
    ]
    assert [members_df.count() for members_df in tile_inputs] == [0]


def test_invalid_rows_are_never_marked_as_duplicates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [INF, 1], [1, 2, 3]] * 2
    records = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    records += [(8, [1, 2], None), (9, [1, 2], None), (None, [1, 2], 1)]
    records += [(1, [1e200, 2e200], 1), (2, [1, 2], 1), (2, [1, 2], 1), (7, [1, 2], 2)]
    singletons = [(i, 0, i, True) for i in range(7, 10 + len(invalid_vectors))]
    linked = [(None, 0, None, True), (1, 2, 1, True), *[(2, 2, 1, False)] * 2]
    assert (
        rows(find_vector_duplicates(make_embeddings(spark, records), 0.93, "label"))
        == linked + singletons
    )
    assert rows(find_vector_duplicates(make_embeddings(spark, []))) == []


def test_query_matches_reference_sql(spark, tmp_path):
    df = make_embeddings(
        spark, [*make_vectors_with_duplicates(64), (-1, None, 0)]
    ).select("vec_id", "embedding", "label")
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")
    actual = embedding_groups(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_reference_sql("embedding_groups", str(tmp_path)))
