"""Tests for the loading jobs: stored output, quarantined records and idempotent reruns."""

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count
from loadlens.plans.loading import settings
from loadlens.plans.loading.log_files import ingest_log_files
from loadlens.plans.loading.logs import load_stage_logs
from loadlens.plans.loading.points import ingest_points, upsert_points
from loadlens.plans.loading.responses import load_responses, upsert_response_series
from tests.building import (
    NOON,
    at,
    on_clock,
    make_point,
    make_stage_line,
    write_files,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql
from tests.reading import read_file_lines, rows, read_sorted_rows

SECONDS_PER_DAY = 86_400


def test_valid_settings_keep_order_and_rejected_settings_keep_raw_text(spark, tmp_path):
    files = {
        "d/status.conf": "e,db,z\ne,db\ne,db,a",
        "d/time.txt": f"soon\n{on_clock(0)},{on_clock(600)}",
        "d/max_metric_list.txt": "z\na\nz",
        "d/p99_metric_list.txt": "",
        "d/set/t2.txt": "sum:a\nx",
        "d/set/t10.txt": "avg:z\nx",
        "d/set/t3.txt": "sum",
    }
    data_dir = write_tables(tmp_path / "data", config_files=list(files.items()))
    for name in ("targets", "time_ranges", "metric_lists", "transform_specs"):
        getattr(settings, f"load_{name}")(spark, data_dir, str(tmp_path))

    def read_column(table, column):
        return pq.read_table(tmp_path / table)[column].to_pylist()

    assert read_column("targets", "host_pattern") == ["z", "a"]
    assert read_column("rejected_targets", "line") == ["e,db"]
    assert read_column("ranges", "start_utc") == [at(60)]
    assert read_column("rejected_ranges", "line") == ["soon"]
    assert read_column("metrics", "measurement") == ["z", "a"]
    assert read_column("unknown_aggregates", "path") == ["d/p99_metric_list.txt"]
    assert read_column("rules", "new_column") == ["avg.z", "sum.a"]
    assert read_column("rejected_rules", "content") == ["sum"]


def test_main_stages_with_invalid_timestamps_are_reported(spark, tmp_path):
    stage_ends = [
        ("s1-main", on_clock(9)),
        ("s2-main", "never"),
        ("s3-cleanup", "never"),
    ]
    lines = [
        (1, i, make_stage_line(stage, on_clock(0), end))
        for i, (stage, end) in enumerate(stage_ends)
    ]
    load_stage_logs(
        spark, write_tables(tmp_path / "data", stage_logs=lines * 2), str(tmp_path)
    )
    assert len(read_sorted_rows(tmp_path / "stages", "stage")) == 3
    assert read_sorted_rows(tmp_path / "unreadable_times", "stage") == [("s2-main",)]


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic malformed responses.
    values = '[["2023-01-10T08:30:00Z",1],["noon",2]]'
    series = f'{{"name":"m","columns":["time","max"],"values":{values}}}'
    bodies = [
        '{"results":[',
        '{"results":[{"error":"busy"}]}',
        '{"results":[{"series":[{}]}]}',
    ]
    bodies += ['{"results":[{}]}', f'{{"results":[{{"series":[{series}]}}]}}']
    responses = [(i, "h1", NOON, body) for i, body in enumerate(bodies)]
    load_responses(
        spark, write_tables(tmp_path / "data", responses=responses), str(tmp_path)
    )
    assert read_sorted_rows(tmp_path / "samples/outcome=accepted", "ts", "value") == [
        (NOON, 1)
    ]
    assert read_sorted_rows(
        tmp_path / "samples/outcome=quarantined", "response_id", "problem", "detail"
    ) == [
        (0, "unreadable_body", bodies[0]),
        (1, "error_answer", "busy"),
        (2, "unnamed_series", None),
        (4, "bad_time", '["noon", 2]'),
    ]


def test_valid_json_of_any_size_is_parsed_and_invalid_json_is_quarantined(
    spark, tmp_path
):
    # Synthetic edge-case responses.
    def make_body(extra_fields, numeric_count=1):
        values = ",".join(
            ['["2023-01-10T08:30:00Z",1.5]'] * numeric_count
            + ['["2023-01-10T08:30:10Z","2"]']
        )
        series = f'{{"name":"m","columns":["time","max"],"values":[{values}]}}'
        return f'{{{extra_fields}"results":[{{"series":[{series}]}}]}}'

    dup_keys = '"note":1,"note":2,'
    valid = [
        make_body(dup_keys),
        make_body(f'"note":"{"x" * 21_000_000}",'),
        make_body(dup_keys, 50_000),
    ]
    invalid = [
        make_body("") + ',{"error":"end of body"}] trailing',
        make_body(dup_keys) + "x",
        make_body(dup_keys)[:-1],
    ]
    invalid += [make_body(f"{dup_keys}'a':1,"), make_body(f'{dup_keys}"a":NaN,')]
    responses = [(i, "h1", NOON, body) for i, body in enumerate([*valid, *invalid])]
    samples_df = load_responses(
        spark, write_tables(tmp_path / "data", responses=responses), str(tmp_path)
    )
    counts = rows(samples_df.groupBy("response_id").agg(count("*"), count("value")))
    assert counts == [(0, 2, 1), (1, 2, 1), (2, 50_001, 50_000)]
    assert (
        read_sorted_rows(tmp_path / "samples/outcome=quarantined", "problem")
        == [("unreadable_body",)] * 5
    )


def test_log_ingest_is_idempotent_and_reports_invalid_files(either, tmp_path):
    first, last = (
        make_stage_line("s-main", on_clock(start), on_clock(start + 60))
        for start in (0, 100)
    )
    files = {
        "w1-#a:b+c%20#/log.csv": f"title\r\n\r\n{first}\r\n{first}\r\n{last}\r\n\r\n",
        "deep/2/log.csv": "no main stage\nnor an end of line",
        "w2-again/log.csv": first,
        "nameless/log.csv": first,
        "3/log.csv": "",
    }
    write_files(tmp_path, files)
    (tmp_path / "3/log.csv").write_bytes(b"\xff made up to be no text")
    reasons = [
        ("no_main",),
        ("no_run_id",),
        ("repeated_run_id",),
        ("unreadable: not UTF-8",),
    ]
    time_range = (str(on_clock(0)), str(on_clock(160)), at(0), at(160))
    for _ in range(2):
        summary_df = ingest_log_files(either, str(tmp_path), str(tmp_path), name="*")
        assert rows(summary_df) == [
            (1, 6, 3, 3, 5, "ok", *time_range),
            (2, 2, 0, None, None, "no_main", *[None] * 4),
        ]
        assert read_sorted_rows(tmp_path / "bad_logs", "reason") == reasons
    lines = read_sorted_rows(
        tmp_path / "stage_logs.parquet", "run_id", "line_no", "line"
    )
    assert lines[:6] == [
        (1, *entry) for entry in enumerate(["title", "", first, first, last, ""], 1)
    ]
    assert read_file_lines(tmp_path / "runs/1/time.txt") == [",".join(time_range[:2])]
    assert load_stage_logs(either, str(tmp_path)).count() == 3


def test_ingest_is_idempotent_and_preserves_other_batches(spark, tmp_path):
    invalid = [
        make_point(0, None, ""),
        make_point(0, None, measurement=""),
        make_point(0, float("inf")),
    ]
    first_dir = write_tables(
        tmp_path / "first",
        points=[make_point(0, 1), make_point(SECONDS_PER_DAY, 2), *invalid],
    )
    late_dir = write_tables(
        tmp_path / "late", points=[make_point(5, 3, lag=3 * SECONDS_PER_DAY)]
    )
    summaries = [
        rows(ingest_points(spark, path, str(tmp_path)))
        for path in (first_dir, late_dir, first_dir)
    ]
    assert summaries[0] == summaries[2]
    assert read_sorted_rows(
        tmp_path / "points/outcome=accepted/day=2023-01-10", "value"
    ) == [(1,), (3,)]
    reasons = read_sorted_rows(tmp_path / "points/outcome=quarantined", "verdict")
    assert reasons == [("bad_value",), ("no_host",), ("no_measurement",)]


def test_ingest_raises_on_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"host": ["h1"], "db": ["lab"]}), tmp_path / "points.parquet"
    )
    with pytest.raises(ValueError, match="measurement, ts, value, received_at"):
        ingest_points(spark, str(tmp_path))


def test_upsert_resumes_and_handles_out_of_order_data(spark, tmp_path, stop_at_commit):
    invalid = [
        make_point(0, float("inf"), lag=3 * SECONDS_PER_DAY),
        make_point(0, 8, None),
    ]
    newer_points = [
        make_point(0, 1, lag=2 * SECONDS_PER_DAY),
        make_point(0, 2, lag=2 * SECONDS_PER_DAY),
        make_point(SECONDS_PER_DAY, 5),
        *invalid,
    ]
    data_dir = write_tables(tmp_path / "data", points=newer_points)
    out_dir = str(tmp_path)
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        upsert_points(spark, data_dir, out_dir)
    write_tables(tmp_path / "data", points=[make_point(0, 9), make_point(0.000001, 4)])
    expected = [(at(0), 2), (at(0.000001), 4), (at(SECONDS_PER_DAY), 5)]
    assert (
        rows(upsert_points(spark, data_dir, out_dir).select("ts", "value")) == expected
    )
    assert (
        rows(upsert_points(spark, data_dir, out_dir).select("ts", "value")) == expected
    )
    assert len(list((tmp_path / "points/_versions").glob("*.json"))) == 3
    assert read_sorted_rows(tmp_path / "rejected_points", "value") == [
        (8,),
        (float("inf"),),
    ]


def test_resumed_response_upsert_matches_reference_sql(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        upsert_response_series(spark, awkward_dir, str(tmp_path))
    resumed_df = upsert_response_series(spark, awkward_dir, str(tmp_path))
    assert_matches_reference_sql(resumed_df, "upsert_response_series", awkward_dir)
