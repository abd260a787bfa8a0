"""Test that each pipeline stage's changes are applied. Documents and credentials are synthetic."""

import subprocess
import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from corpus_pipeline import COLUMNS, PIPELINE_STAGES, run
from loadlens.llm import cap_filters, dimension_scan, lattice, repeats, token_files
from tests.building import make_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.reading import rows

CLEAN_DOCS = {i: generate_text(i, 150, "de" if i % 3 else "en") for i in range(30)}
TEXT_WITH_SECRET = f"{generate_text(40, 80)} password = hunter2hunter2 end"
TEXTS = CLEAN_DOCS | {
    30: None,
    31: "",
    32: "1 2 3",
    33: CLEAN_DOCS[3],
    34: f"{CLEAN_DOCS[4]} end",
    36: TEXT_WITH_SECRET,
}
TEXTS[35] = generate_text(35, 99, "ru")


def create_corpus_df(spark, texts):
    data = [
        (
            doc_id,
            text,
            ["en", "de", None][doc_id % 3],
            [None, "web"][doc_id % 2],
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    return make_df(
        spark,
        data,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = create_corpus_df(spark, TEXTS)
    stage_outputs = {}
    for name, stage in PIPELINE_STAGES[:-1]:
        docs_df = stage(spark, with_conflicting_columns(docs_df), "").checkpoint()
        assert (
            docs_df.dtypes == create_corpus_df(spark, {}).dtypes
            and tuple(docs_df.columns) == COLUMNS
        )
        stage_outputs[name] = rows(docs_df)
    assert [row[0] for row in stage_outputs["language_id"]] == [*CLEAN_DOCS, 33, 34, 36]
    assert [row[0] for row in stage_outputs["near_duplicates"]] == [*CLEAN_DOCS, 36]
    assert stage_outputs["secret_scan"] == rows(
        create_corpus_df(
            spark, CLEAN_DOCS | {36: f"{generate_text(40, 80)} [SECRET] end"}
        )
    )
    assert set(stage_outputs["source_mix"]) <= set(stage_outputs["secret_scan"])
    assert set(Counter(stage_outputs["source_mix"]).values()) == {1, 2}
    first_pieces_df = (
        PIPELINE_STAGES[-1][1](spark, docs_df, "")
        .selectExpr("inline(pieces)")
        .filter("start = 0")
    )
    assert rows(first_pieces_df.select("doc_id")) == [
        row[:1] for row in stage_outputs["source_mix"]
    ]


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    data = [
        (None, CLEAN_DOCS[0], "en", "web", None),
        *[(1, CLEAN_DOCS[3], None, "web", 7)] * 2,
    ]
    data += [(2, None, None, None, None), (3, "", "en", "", 0)]
    data += [(4, generate_text(4, 100_000), "en", "web", None)]
    result_df = stage(
        spark,
        with_conflicting_columns(
            spark.createDataFrame(data, create_corpus_df(spark, {}).schema)
        ),
        "",
    )
    if name == "packing":
        first_pieces_df = (
            result_df.selectExpr("inline(pieces)").filter("start = 0").select("doc_id")
        )
        assert rows(first_pieces_df) == [row[:1] for row in data]
    elif name == "source_mix":
        assert set(rows(result_df)) == {row for row in data if row[1]}
    else:
        assert rows(result_df) == [
            row for row in data if row[1] or name != "language_id"
        ]


@pytest.mark.parametrize("texts", [TEXTS, {}])
def test_end_to_end_run_packs_only_retained_documents(spark, tmp_path, texts):
    pq.write_table(
        create_corpus_df(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    packed_ids = {
        doc_id
        for (doc_id,) in rows(
            run(spark, str(tmp_path)).selectExpr("explode(pieces.doc_id)")
        )
    }
    assert packed_ids <= {*CLEAN_DOCS, 36} and len(packed_ids) >= len(texts) * 2 // 3


def test_executor_code_unpickles_without_package_installed():
    tasks = [
        cap_filters.CapFilters,
        dimension_scan.scan_list,
        lattice.Lattice,
        repeats._remove_passages,
    ]
    unpickle_script = "import pickle, sys; sys.modules['loadlens'] = None; pickle.load(sys.stdin.buffer)"
    pickled_tasks = cloudpickle.dumps([*tasks, token_files._encode_shard])
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled_tasks, check=True
    )
