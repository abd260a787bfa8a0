"""Tests for the report jobs and their output files, using hand-computed expected values."""

import re
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from loadlens.operators import matching
from loadlens.plans.discovery.inventory import target_liveness
from loadlens.plans.reports import hosts
from loadlens.plans.reports.desks import host_report_from_files
from loadlens.plans.reports.refresh import (
    CELL_KEYS,
    refresh_report_late_points,
    read_stored_report,
)
from loadlens.settings import CPU_SYSTEM, CPU_USER, REPORT_FILE, TimeConfig
from tests.building import at, on_clock, make_point, make_target, write_tables
from tests.reading import read_file_lines, get_query_plan, rows, read_sorted_rows

LABEL_HEADER = "Host_alias,Start_Time,End_Time"
FIRST_WINDOW = "2023-01-10 12:01:00,2023-01-10 12:09:00"
INVERTED_WINDOW = "2023-01-10 12:01:00,2023-01-10 12:00:40"


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        points=[
            *[
                make_point(59.999999, 900),
                make_point(60, 1),
                make_point(540, 5),
                make_point(540.000001, 900),
            ],
            *[
                make_point(100, 9, "h2"),
                make_point(100, float("nan")),
                make_point(100, 900, "h10"),
            ],
            *[
                make_point(300, 2, "h2", CPU_SYSTEM, lag=900),
                make_point(100, 900, db="other"),
            ],
        ],
        targets=[make_target(2, "h[12]", "both, of them"), make_target(1, "h1")],
        time_ranges=[(2, on_clock(0), on_clock(100)), (1, on_clock(0), on_clock(600))],
        metric_lists=[
            *[(3, "mean", CPU_USER), (1, "sum", CPU_USER), (4, "sum", CPU_USER)],
            *[(2, "max", r"cpu.s\w*"), (5, "average", CPU_USER)],
        ],
    )


def test_report_file_matches_configuration(spark, data_dir, tmp_path):
    hosts.host_report(spark, data_dir, str(tmp_path))
    assert read_file_lines(tmp_path / REPORT_FILE) == [
        rf"{LABEL_HEADER},sum_node.cpu.usr,max_cpu.s\w*,mean_node.cpu.usr",
        f"h1,{FIRST_WINDOW},6.0,,3.0",
        f"h1,{INVERTED_WINDOW},,,",
        f'"both, of them",{FIRST_WINDOW},15.0,,5.0',
        f'"both, of them",{INVERTED_WINDOW},,,',
    ]


def test_rerun_with_different_timezone_and_trims_overwrites_report(
    spark, data_dir, tmp_path
):
    hosts.host_report(spark, data_dir, str(tmp_path))
    time_config = TimeConfig("Asia/Dubai", trim_start=1800, trim_end=-1800)
    hosts.host_report(spark, data_dir, str(tmp_path), clock=time_config, aggs=["sum"])
    header, first_row, *other_rows = read_file_lines(tmp_path / REPORT_FILE)
    assert (header, len(other_rows)) == (f"{LABEL_HEADER},sum_node.cpu.usr", 3)
    assert first_row == "h1,2023-01-10 12:30:00,2023-01-10 12:40:00,1806.0"


def test_report_scan_is_pruned_and_partially_aggregated_before_shuffle(
    spark, data_dir, monkeypatch
):
    plans, materialize = [], matching.materialize
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    hosts.host_report(spark, data_dir)
    [plan] = plans
    pushed_filters, read_schema = (
        re.search(f"{name}: (.*)", plan)[1] for name in ("PushedFilters", "ReadSchema")
    )
    assert (
        "In(measurement" in pushed_filters and "GreaterThanOrEqual(ts" in pushed_filters
    )
    assert "received_at" not in read_schema
    assert "partial_sum" in plan and len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    ("metrics", "message"),
    [
        ([], "at least one metric"),
    ],
)
def test_wide_report_rejects_invalid_metrics(spark, data_dir, metrics, message):
    with pytest.raises(ValueError, match=message):
        hosts.host_report_wide(spark, data_dir, metrics=metrics)


def test_unknown_aggregates_are_reported(spark, data_dir, tmp_path):
    assert hosts.report_named_aggregates(spark, data_dir, str(tmp_path)).isEmpty()
    assert read_sorted_rows(tmp_path / "unknown_aggregates", "metric_id", "agg") == [
        (5, "average")
    ]


def test_report_and_derived_report_are_both_written(spark, data_dir, tmp_path):
    hosts.report_then_transform(spark, data_dir, str(tmp_path))
    derived = read_file_lines(tmp_path / "query_results/all_hosts_output-derived.csv")
    assert (
        read_file_lines(tmp_path / REPORT_FILE)[3]
        == f'"both, of them",{FIRST_WINDOW},9.0,5.0,2.0,,,'
    )
    assert (
        derived[0]
        == f"{LABEL_HEADER},mean_link_rx,avg.cpu.peak,sum.drives,avg.cpu.blend"
    )
    assert derived[2:4] == [
        f"h1,{INVERTED_WINDOW},,,0.0,0.0",
        f'"both, of them",{FIRST_WINDOW},,5.5,0.0,7.0',
    ]


def test_target_liveness_defaults_to_current_time(spark, tmp_path):
    now = datetime.now(UTC)
    future_points = [
        ("h1", "lab", CPU_USER, now + timedelta(seconds=i), 1.0, now)
        for i in range(300)
    ]
    targets = [make_target(i, f"h{i}") for i in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, points=[*future_points, make_point(0, 1, "h2")], targets=targets
    )
    states = rows(target_liveness(spark, data_dir).select("target_id", "state"))
    assert states == [(1, "live"), (2, "silent"), (3, "never")]


def test_writes_one_report_per_desk(spark, data_dir, tmp_path):
    time_range = f"{on_clock(0)},{on_clock(600)}"
    files = {
        "ana/status.conf": "e:1,lab,h1:one\nbroken line",
        "ana/time.txt": f"yesterday\n{time_range}",
        "ana/max_metric_list.txt": CPU_USER,
        "ana/p99_metric_list.txt": f"# tail\n{CPU_USER}",
        "ben/status.conf": "e:1,lab,h2\ne:1,lab,h1",
        "ben/time.txt": time_range,
        "ben/sum_metric_list.txt": CPU_USER,
    }
    write_tables(tmp_path / "data", config_files=list(files.items()))
    host_report_from_files(spark, data_dir, str(tmp_path))
    ana_lines, ben_lines = (
        read_file_lines(tmp_path / "desks" / desk / REPORT_FILE)
        for desk in ("ana", "ben")
    )
    assert ana_lines == [f"{LABEL_HEADER},max_node.cpu.usr", f"one,{FIRST_WINDOW},5.0"]
    assert ben_lines == [
        f"{LABEL_HEADER},sum_node.cpu.usr",
        f"h2,{FIRST_WINDOW},9.0",
        f"h1,{FIRST_WINDOW},6.0",
    ]
    assert read_sorted_rows(
        tmp_path / "rejected_lines", "path", "line_no", "reason"
    ) == [
        ("ana/p99_metric_list.txt", 2, "unknown_aggregate"),
        ("ana/status.conf", 2, "bad_fields"),
        ("ana/time.txt", 1, "bad"),
    ]


def test_refresh_applies_late_samples_once_and_matches_full_recompute(
    spark, data_dir, tmp_path
):
    def refresh():
        out_dir = str(tmp_path)
        return rows(
            refresh_report_late_points(
                spark, data_dir, out_dir, first_report_at=at(101)
            )
        )

    def read_stored_cells():
        return rows(
            read_stored_report(spark, str(tmp_path)).select(*CELL_KEYS, "value")
        )

    def recompute_cells():
        return rows(
            hosts.host_report(spark, data_dir).select(*CELL_KEYS, "value").dropna()
        )

    assert refresh()[:2] == [(1, 1, 1, 1.0, 6.0, 1), (1, 1, 3, 1.0, 3.0, 1)]
    # Append batches with received_at after, at and before the high-water mark.
    for lag, total in ((5000, 12), (5000, 18), (4000, 24), (1, 30)):
        write_tables(tmp_path / "data", points=[make_point(70, 6, lag=lag)])
        previous_versions = set(tmp_path.glob("report/v*"))
        assert refresh() == refresh()
        [new_version] = set(tmp_path.glob("report/v*")) - previous_versions
        assert len(read_sorted_rows(new_version, "metric_id")) == 4
        assert read_stored_cells()[0] == (1, 1, 1, total)
    assert read_stored_cells() == recompute_cells()

    overwritten_file = sorted((tmp_path / "data/points.parquet").iterdir())[-1]
    pq.write_table(pq.read_table(overwritten_file)[:0], overwritten_file)
    write_tables(tmp_path / "data", targets=[make_target(3, "h10")])
    refresh()
    assert read_stored_cells() == recompute_cells() and read_stored_cells()[0] == (
        1,
        1,
        1,
        24,
    )
