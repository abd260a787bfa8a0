"""Query results are unchanged after executor loss."""

import pytest

from loadlens.llm import queries

SHUFFLE_QUERIES = [
    queries.token_file_index,
    queries.source_mix,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
]


def count_shuffle_outputs(spark):
    shuffles = (
        spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().values().toVector()
    )
    return sum(
        shuffles.apply(i).numAvailableMapOutputs() for i in range(shuffles.size())
    )


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks of a local session's only executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_recomputes_same_result_after_executor_loss(cramped, data_root, query):
    result_df = query(cramped, str(data_root / "sf0.001"))
    expected = sorted(result_df.collect())
    simulate_executor_loss(cramped)
    assert expected and count_shuffle_outputs(cramped) == 0
    assert sorted(result_df.collect()) == expected
    assert count_shuffle_outputs(cramped) > 0
