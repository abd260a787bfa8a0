"""Tests that streaming results are unaffected by batch boundaries, crashes and restarts."""

import pytest
from loadlens.streaming.runs import stream_merge_runs, stream_workload_report
from loadlens.streaming.samples import stream_host_sessions, stream_rollup
from tests.awkward import build_edge_case_tables
from tests.building import NOON, at, on_clock, make_point, make_stage_line, write_tables
from tests.comparing import assert_matches_reference_sql
from tests.reading import rows, read_sorted_rows

STREAM_SOURCE_TABLES = {
    "stream_rollup": "points",
    "stream_host_report": "points",
    "stream_metric_discovery": "points",
    "stream_latest_values": "points",
    "stream_host_sessions": "points",
    "stream_workload_report": "stage_logs",
}


def write_first_batch(data_dir, table_name):
    """Write the edge-case tables with only half the rows of `table_name`, and return the rest."""
    tables = build_edge_case_tables()
    write_tables(data_dir, **tables | {table_name: tables[table_name][::2]})
    return {table_name: tables[table_name][1::2]}


def test_each_report_file_is_merged_once(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    second_batch = write_first_batch(data_dir, "result_files")
    stream_merge_runs(spark, str(data_dir), output_dir)
    write_tables(data_dir, **second_batch)
    for _ in range(2):
        merged_df = stream_merge_runs(spark, str(data_dir), output_dir)
        assert_matches_reference_sql(merged_df, "stream_merge_runs", str(data_dir))


def test_samples_beyond_allowed_lateness_go_to_side_table(spark, tmp_path):
    points = [make_point(0, 1, lag=600), make_point(1, 2, lag=600.000001)]
    rollup_df = stream_rollup(
        spark, write_tables(tmp_path / "data", points=points), str(tmp_path)
    )
    assert rows(rollup_df.select("sum_value")) == [(1,)]
    assert read_sorted_rows(tmp_path / "too_late", "value") == [(2,)]


def test_late_sample_merges_sessions_across_midnight(spark, tmp_path):
    midnight = 15.5 * 3600
    data_dir = tmp_path / "data"
    write_tables(
        data_dir,
        points=[make_point(midnight + offset, 1) for offset in (-20, 40, 70.000001)],
    )
    assert stream_host_sessions(spark, str(data_dir), str(tmp_path)).count() == 3
    write_tables(data_dir, points=[make_point(midnight + 10, 1, lag=9000)])
    sessions_df = stream_host_sessions(spark, str(data_dir), str(tmp_path))
    actual = rows(sessions_df.select("session_start", "point_count"))
    assert actual == [(at(midnight - 20), 3), (at(midnight + 70.000001), 1)]


def test_appended_log_lines_update_and_retract_run_rows(spark, tmp_path):
    data_dir = tmp_path / "data"
    write_tables(
        data_dir,
        points=[make_point(100, 4), make_point(400, 7)],
        runs=[(1, "lab", "w.xml", NOON)],
    )
    peaks_by_end = {on_clock(300): [(4,)], on_clock(600): [(7,)], "unreadable": []}
    for line_no, (end, peaks) in enumerate(peaks_by_end.items()):
        write_tables(
            data_dir,
            stage_logs=[(1, line_no, make_stage_line("main", on_clock(0), end))],
        )
        report_df = stream_workload_report(spark, str(data_dir), str(tmp_path))
        assert rows(report_df.select("max_cpu")) == peaks
