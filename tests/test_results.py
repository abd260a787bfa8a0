"""Tests for the output files of the transform and merge jobs."""

import pytest

from loadlens.plans.results.merge import merge_folder, merge_runs, merge_runs_by_name
from loadlens.plans.results.transform import (
    transform_and_merge,
    transform_files,
    transform_reports,
)
from loadlens.settings import REPORT_FILE
from tests.building import NOON, write_files, write_tables
from tests.reading import read_file_lines, rows, read_sorted_rows

USR, SYS = "max_node.cpu.usr", "max_node.cpu.sys"
READ, WRITE, LOST = "a#op:read#size:4k+1#", "b#op:50%25 write#", "c#op:lost#"
INPUT_FILES = {
    f"lab/{READ}/{REPORT_FILE}": f'Host_alias,{USR},{SYS},n\n"x,y",1,3,007\r\n\nz,,None\n',
    f"lab/{WRITE}/{REPORT_FILE}": f"{USR},Host_alias\n5,w,surplus",
    f"lab/{LOST}/query_results/other.csv": "m\n9\n",
    f"lab/unnamed/{REPORT_FILE}": "",
}
EXPECTED_STACKED_LINES = [
    f"op,size,Host_alias,{USR},{SYS},n",
    'read,4k+1,"x,y",1,3,007',
    "read,4k+1,z,,None",
    "50%25 write,5,w,surplus",
]
EXPECTED_ALIGNED_LINES = [
    f"op,size,Host_alias,m,{USR},{SYS},n",
    'read,4k+1,"x,y",,1,3,007',
    "read,4k+1,z,,,None,",
    "50%25 write,,w,,5,,",
    "lost,,,9,,,",
]
EXPECTED_PROBLEMS = [
    (f"lab/{WRITE}/{REPORT_FILE}", "different"),
    (f"lab/{LOST}", "no_file"),
]
EXPECTED_DERIVED_LINES = [
    "Host_alias,n,sum.cpu,avg.cpu",
    '"x,y",007,4.0,2.0',
    "z,,0.0,",
]
RULE_FILES = {
    "cpu/t1.txt": f"sum:cpu\n{USR}\n{SYS}",
    "cpu/t2.txt": f"avg-cpu\n{USR}\n{SYS}\n\n",
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        result_files=[(path, NOON, content) for path, content in INPUT_FILES.items()],
        transform_specs=[
            (spec_id, "cpu", op, "cpu", [USR, SYS])
            for spec_id, op in [(2, "avg"), (1, "sum")]
        ],
    )


def test_merge_writes_one_file_per_root_and_reports_mismatched_or_missing_files(
    spark, data_dir, tmp_path
):
    merge_runs(spark, data_dir, str(tmp_path))
    assert (
        read_file_lines(tmp_path / "roots/lab/all_hosts_output-merge.csv")
        == EXPECTED_STACKED_LINES
    )
    assert (
        read_sorted_rows(tmp_path / "merge_problems", "path", "status")
        == EXPECTED_PROBLEMS
    )


def test_merge_by_name_puts_attributes_first(spark, data_dir, tmp_path):
    merge_runs_by_name(spark, data_dir, str(tmp_path))
    assert (
        read_file_lines(tmp_path / "roots/lab/all-merge.csv") == EXPECTED_ALIGNED_LINES
    )


def test_merge_folder_matches_table_merge_and_ignores_its_own_output(spark, tmp_path):
    parent = tmp_path / "#not:mine# [1]"
    write_files(parent, INPUT_FILES)
    root = parent / "lab"
    for _ in range(2):
        assert (
            rows(merge_folder(spark, str(root)).select("path", "status"))
            == EXPECTED_PROBLEMS
        )
        assert rows(merge_folder(spark, str(root), name="*.csv", by_name=True)) == []
        assert (
            read_file_lines(root / "all_hosts_output-merge.csv")
            == EXPECTED_STACKED_LINES
        )
        assert read_file_lines(root / "all-merge.csv") == EXPECTED_ALIGNED_LINES


def test_merge_folder_treats_part_files_as_one_report(spark, tmp_path):
    part_files = {
        f"#n:1#/{REPORT_FILE}/part-0000{i}.txt": f"a\n{i}\n" for i in range(3)
    }
    write_files(
        tmp_path,
        part_files | {f"#n:2#/{REPORT_FILE}": "a\n9", "#n:2#/images/part-0": "x\ny"},
    )
    assert rows(merge_folder(spark, str(tmp_path))) == []
    assert read_file_lines(tmp_path / "all_hosts_output-merge.csv") == [
        "n,a",
        "1,0",
        "1,1",
        "1,2",
        "2,9",
    ]


def test_missing_inputs_fail_fast(spark, tmp_path):
    write_files(tmp_path, {**RULE_FILES, "none/readme.txt": "x", "r.csv": "a"})
    with pytest.raises(FileNotFoundError, match="no such folder"):
        merge_folder(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="no such file"):
        transform_files(spark, [str(tmp_path / "absent.csv")], str(tmp_path / "cpu"))
    with pytest.raises(FileNotFoundError, match="no rule files"):
        transform_files(spark, [str(tmp_path / "r.csv")], str(tmp_path / "none"))


def test_transform_preserves_passthrough_columns_and_reports_rejected_rules(
    spark, data_dir, tmp_path
):
    transform_reports(spark, data_dir, str(tmp_path))
    [output_path] = (tmp_path / "reports").rglob("*.csv")
    assert (
        output_path
        == tmp_path / f"reports/lab/{READ}/query_results/all_hosts_output-cpu.csv"
    )
    assert read_file_lines(output_path) == EXPECTED_DERIVED_LINES
    assert read_sorted_rows(tmp_path / "refused_rules", "path", "reason") == [
        (f"lab/{WRITE}/{REPORT_FILE}", f"missing input: {SYS}"),
        (f"lab/unnamed/{REPORT_FILE}", f"missing input: {USR}, {SYS}"),
    ]


def test_transform_output_is_identical_for_small_and_large_files(either, tmp_path):
    write_files(tmp_path, INPUT_FILES | RULE_FILES)
    report_paths = [str(tmp_path / "lab" / run / REPORT_FILE) for run in (READ, WRITE)]
    rejected_df = transform_files(either, report_paths, str(tmp_path / "cpu"))
    assert rows(rejected_df) == [
        (f"file:{report_paths[1]}", "cpu", f"missing input: {SYS}")
    ]
    output_path = tmp_path / "lab" / READ / "query_results/all_hosts_output-cpu.csv"
    assert (
        output_path.read_bytes()
        == "".join(f"{line}\n" for line in EXPECTED_DERIVED_LINES).encode()
    )


def test_transform_handles_duplicate_and_case_sensitive_columns_across_splits(
    either, tmp_path
):
    lines = [f"{'ü' * i},{i},99,n,N" for i in range(30)]
    report = "\r\n".join(["Host_alias,a,a,n,N", *lines])
    write_files(tmp_path, {"r.csv": report, "set/t.txt": "sum:s\na\na"})
    assert (
        rows(transform_files(either, [str(tmp_path / "r.csv")], str(tmp_path / "set")))
        == []
    )
    expected = "".join(f"{'ü' * i},n,N,{2.0 * i}\n" for i in range(30))
    assert (
        tmp_path / "r-set.csv"
    ).read_bytes() == f"Host_alias,n,N,sum.s\n{expected}".encode()


def test_merged_derived_report_drops_input_columns(spark, data_dir, tmp_path):
    transform_and_merge(spark, data_dir, str(tmp_path))
    assert read_file_lines(tmp_path / "roots/lab/all_hosts_output-cpu-merge.csv") == [
        "op,size,Host_alias,n,sum.cpu.peak,avg.cpu.peak",
        'read,4k+1,"x,y",007,4.0,2.0',
        "read,4k+1,z,,0.0,",
    ]
    missing_inputs = read_sorted_rows(tmp_path / "missing_inputs", "path", "missing")
    assert missing_inputs == [(f"lab/{WRITE}/{REPORT_FILE}", [SYS])]
