"""Check the results and output files of the multi-desk jobs against hand-computed values."""

import pytest

from loadlens.plans.discovery.desks import discover_and_report_desks
from loadlens.plans.results.desks import transform_desk_reports
from loadlens.settings import CPU_SYSTEM, CPU_USER, CPU_WAIT, REPORT_FILE
from tests.building import at, on_clock, make_point, write_files, write_tables
from tests.reading import read_file_lines, rows, read_sorted_rows

LABEL_HEADER = "Host_alias,Start_Time,End_Time"
WINDOW = "2023-01-10 12:01:00,2023-01-10 12:09:00"
FILES = {
    "ana/status.conf": "e:1,lab,h1:one\nbroken\ne:1,lab,h2",
    "ana/time.txt": f"{on_clock(0)},{on_clock(600)}",
    "ana/max_metric_list.txt": f"cpu.\\\\w*\n{CPU_USER}\nbad[\\w*",
    "ana/sum_metric_list.txt": f"{CPU_USER}\n{CPU_WAIT}",
    "ana/mean_metric_list.txt": "none\\w*",
    "ana/cpu/t1.txt": "sum:old\nsum_node.cpu.usr",
    "ana/cpu/t2.txt": "avg-half\nsum.all\nmax_node.cpu.usr\nsum_node.cpu.wait",
    "ana/labels/t1.txt": "sum:x\nHost_alias",
    "ana/ratio/t1.txt": "ratio:x\nmax_node.cpu.usr",
    "ben/rules/t1.txt": "sum:x\ny",
}
POINTS = [make_point(100, 4), make_point(200, 6), make_point(300, 2, "h2", CPU_SYSTEM)]
POINTS += [
    make_point(299, 9, "h1", CPU_WAIT, "other"),
    make_point(289, 1, "h2", "cpu.gone"),
]


@pytest.fixture
def data_dir(tmp_path):
    updated_rules = [("ana/cpu/t1.txt", "sum:all\nsum_node.cpu.usr\nsum_node.cpu.usr")]
    tables = {
        "points": POINTS,
        "config_files": list(FILES.items()),
        "rule_files": updated_rules,
    }
    return write_tables(tmp_path / "data", **tables)


@pytest.mark.parametrize("real_files", [False, True])
def test_writes_metric_lists_report_and_charts_per_desk(
    spark, data_dir, tmp_path, real_files
):
    write_files(tmp_path / "all", FILES)
    desks_dir = str(tmp_path / "all") if real_files else None
    output_dir = tmp_path / "desks/ana"
    cells_df = discover_and_report_desks(
        spark, data_dir, str(tmp_path), desks_dir=desks_dir, as_of=at(300)
    )
    assert rows(cells_df.filter("discovered").select("target_line", "value")) == [
        (1, None),
        (3, 2),
    ]
    assert read_file_lines(output_dir / "max_metric_list.txt") == [CPU_USER, CPU_SYSTEM]
    assert read_file_lines(output_dir / "mean_metric_list.txt") == []
    assert read_file_lines(output_dir / REPORT_FILE) == [
        f"{LABEL_HEADER},max_node.cpu.usr,max_node.cpu.sys,sum_node.cpu.usr,sum_node.cpu.wait",
        f"one,{WINDOW},6.0,,10.0,",
        f"h2,{WINDOW},,2.0,,",
    ]
    charts = read_sorted_rows(tmp_path / "charts", "server", "agg", "bucket_values")
    assert charts == [("h1", "max", [4, 6]), ("h1", "sum", [4, 6]), ("h2", "max", [2])]
    assert read_sorted_rows(tmp_path / "rejected_lines", "path", "line_no") == [
        ("ana/status.conf", 2)
    ]


def test_applies_latest_rules_and_reports_rejected_rules(spark, data_dir, tmp_path):
    cells_df = transform_desk_reports(spark, data_dir, str(tmp_path)).dropna(
        subset="value"
    )
    assert rows(cells_df.select("column_name", "value")) == [
        ("avg.half", 0),
        ("avg.half", 13),
    ]
    header, *lines = read_file_lines(
        tmp_path / "desks/ana/query_results/all_hosts_output-cpu.csv"
    )
    assert header == rf"{LABEL_HEADER},max_cpu.\w*,max_bad[\w*,mean_none\w*,avg.half"
    assert lines == [f"one,{WINDOW},,,,13.0", f"h2,{WINDOW},,,,0.0"]
    assert read_sorted_rows(tmp_path / "refused_rules", "spec_dir", "reason") == [
        ("ana/labels", "missing input: Host_alias"),
        ("ana/ratio", "unknown_op: ana/ratio/t1.txt"),
        ("ben/rules", "the desk has no report"),
    ]
