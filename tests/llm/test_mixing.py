"""Test source mixing: weighted allocation, repeat caps and deterministic sampling."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadlens.llm.mixing import MixConfig, allocate_copies, mix_sources
from loadlens.llm.presets import MIX_CONFIG
from loadlens.llm.queries import source_mix
from tests.building import make_df
from tests.llm.corpora import with_conflicting_columns
from tests.reading import get_query_plan, rows


def make_corpus(spark, data):
    return with_conflicting_columns(
        make_df(spark, data, "doc_id bigint, source string, text string")
    )


def targets(spark, sizes, config):
    data = [
        (doc_id, source, "w\t" * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    return dict(
        rows(
            allocate_copies(make_corpus(spark, data), config).select("source", "target")
        )
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(either):
    # In code point order the weights are 3, 1, 2, 3, 1. Of the 450-word budget, B is capped at 20
    # and b at 0. Redistribution then caps a and é at 80 and 200, leaving 150 for the null source.
    sizes = {None: 150, "é": 100, "b": 0, "a": 40, "B": 10}
    assert targets(either, sizes, MIX_CONFIG) == {
        "B": 20,
        "a": 80,
        "b": 0,
        "é": 200,
        None: 150,
    }
    assert targets(either, {"": 100, None: 300}, MixConfig((1, 3))) == {
        "": 100,
        None: 300,
    }


def test_named_weights_exclude_unlisted_sources_and_may_underfill_budget(spark):
    config = MixConfig({"a": 1, None: 3}, budget=10, max_repeats=3)
    assert targets(spark, {"a": 10, "b": 10, None: 5}, config) == {
        "a": 30,
        "b": 0,
        None: 15,
    }
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])


def test_copy_counts_use_seeded_stochastic_rounding(either):
    data = [(doc_id, "hot" if doc_id % 3 else "rare", "a b") for doc_id in range(6000)]
    config = MixConfig({"hot": 1, "rare": 5})
    mixed_df = mix_sources(make_corpus(either, data), config)
    copies = Counter(rows(mixed_df.select("source", "doc_id")))
    histogram = Counter((source, count) for (source, _), count in copies.items())
    assert histogram == pytest.approx(
        {("hot", 1): 1000, ("rare", 2): 1000, ("rare", 3): 1000}, rel=0.1
    )
    assert rows(mix_sources(make_corpus(either, data).repartition(7), config)) == rows(
        mixed_df
    )
    assert rows(
        mix_sources(make_corpus(either, data), MixConfig(config.weights, seed=1))
    ) != rows(mixed_df)


def test_preserves_all_columns_of_edge_case_rows(either):
    data = [
        (None, None, "no id"),
        *[(1, None, "w " * 200_000)] * 2,
        (2, None, None),
        (3, "e", ""),
    ]
    docs_df = make_corpus(either, data)
    mixed_df = mix_sources(docs_df, MixConfig([1], budget=2))
    assert mixed_df.columns == docs_df.columns
    assert rows(mixed_df) == rows(make_corpus(either, data[:4] * 2))
    assert rows(mix_sources(make_corpus(either, []), MIX_CONFIG)) == []


def test_counts_words_per_row_for_duplicate_or_null_ids(spark, tmp_path):
    data = [
        (None, None, "a"),
        *[(1, "web", "a b")] * 2,
        (1, "web", "a b c"),
        (2, "web", None),
    ]
    data += [(1, "books", "w " * 900)]
    pq.write_table(make_corpus(spark, data).toArrow(), tmp_path / "documents.parquet")
    actual = rows(source_mix(spark, str(tmp_path)).select("doc_id", "size", "taken"))
    allocations = rows(
        allocate_copies(make_corpus(spark, data), MIX_CONFIG).select(
            "doc_id", "size", "copies"
        )
    )
    assert actual == [
        (doc_id, size, size * copies) for doc_id, size, copies in allocations
    ]
    assert actual[:4] == [(None, 1, 2), (1, 2, 4), (1, 2, 4), (1, 3, 6)]


def test_corpus_mix_approximates_targets_without_python_udfs(spark, fleet_dir):
    mix_df = source_mix(spark, fleet_dir)
    by_source = rows(
        mix_df.groupBy("source_size", "target").agg(F.sum("size"), F.sum("taken"))
    )
    source_sizes, target_sizes, summed_sizes, sampled_sizes = zip(
        *by_source, strict=True
    )
    assert source_sizes == summed_sizes and sum(target_sizes) == pytest.approx(
        1.5 * sum(source_sizes)
    )
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.05)
    assert mix_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    assert "Python" not in get_query_plan(mix_df) and "Arrow" not in get_query_plan(
        mix_df
    )
