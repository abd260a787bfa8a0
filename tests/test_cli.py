"""End-to-end CLI tests, from argument parsing to output files."""

import pytest

from loadlens.cli import build_parser, main
from loadlens.jobs import JOBS
from loadlens.settings import CPU_SYSTEM, CPU_USER, REPORT_FILE
from tests.building import at, on_clock, make_point, write_files, write_tables
from tests.reading import read_file_lines, read_sorted_rows

POINTS = [
    make_point(70, 1),
    make_point(80, 2),
    make_point(90, 9),
    make_point(300, 4, measurement=CPU_SYSTEM),
]


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
    assert "--trim-start" in capsys.readouterr().out


def test_job_applies_options_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        points=[*POINTS, make_point(70, 5, "h2")],
        time_ranges=[(1, on_clock(0), on_clock(100))],
        metric_lists=[(1, "max", CPU_USER)],
    )
    options = ["--out", str(tmp_path), "--places", "1", "--trim-end", "15"]
    assert main(["busiest_hosts", data_dir, *options], spark) == 0
    assert read_sorted_rows(tmp_path / "busiest_hosts.parquet", "host", "peak") == [
        ("h2", 5)
    ]


def test_report_transform_and_merge_run_end_to_end(spark, tmp_path, capsys):
    config_files = {
        "status.conf": "# hosts\ne:1,lab,h1:one\nbroken",
        "late_time.txt": f"{on_clock(200)},{on_clock(600)}",
        "early_time.txt": f"{on_clock(0)},{on_clock(200)}",
        "sum_metric_list.txt": "netdata.node.cpu.\\\\w*\n" + CPU_USER,
        "median_metric_list.txt": CPU_USER,
        "rules/t1.txt": "sum-cpu\nsum_node.cpu.usr\nsum_node.cpu.sys",
    }
    write_files(tmp_path, config_files)
    hosts_file, *time_files, sum_file, median_file, _ = (
        str(tmp_path / name) for name in config_files
    )
    run_dir = tmp_path / "tree/#op:read#"
    inputs = [
        "--hosts-file",
        hosts_file,
        "--times",
        *time_files,
        "--metrics",
        sum_file,
        median_file,
    ]
    data_dir = write_tables(tmp_path / "data", points=POINTS)
    options = ["--as-of", str(at(305)), "--out", str(run_dir)]
    assert main(["report", data_dir, *inputs, *options], spark) == 0
    stdout = capsys.readouterr().out
    assert "broken" in stdout and "3 of 6 cells have a value" in stdout
    late_window = f"{on_clock(260)},{on_clock(540)}"
    early_window = f"{on_clock(60)},{on_clock(140)}"
    assert read_file_lines(run_dir / REPORT_FILE) == [
        "Host_alias,Start_Time,End_Time,sum_node.cpu.usr,sum_node.cpu.sys,median_node.cpu.usr",
        f"one,{late_window},,4.0,",
        f"one,{early_window},12.0,,2.0",
    ]
    assert read_file_lines(run_dir / "expanded_lists/sum_metric_list.txt") == [
        CPU_USER,
        CPU_SYSTEM,
    ]
    assert len(list((run_dir / "query_results/h1-images").glob("*.png"))) == 3

    rule_args = ["--rules", str(tmp_path / "rules")]
    assert main(["transform", str(run_dir / REPORT_FILE), *rule_args], spark) == 0
    assert (
        main(
            ["merge", str(run_dir.parent), "--name", "all_hosts_output-rules.csv"],
            spark,
        )
        == 0
    )
    assert read_file_lines(run_dir.parent / "all_hosts_output-rules-merge.csv") == [
        "op,Host_alias,Start_Time,End_Time,median_node.cpu.usr,sum.cpu",
        f"read,one,{late_window},,4.0",
        f"read,one,{early_window},2.0,12.0",
    ]


def test_failures_print_error_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    write_files(tmp_path, {"r.csv": "a\n1", "rules/t1.txt": "sum:s\nb"})
    assert main(["merge", "absent#op:read#"], spark) == 1
    assert (
        main(["transform", f"{tmp_path}/r.csv", "--rules", f"{tmp_path}/rules"], spark)
        == 1
    )
    captured = capsys.readouterr()
    assert "no such folder" in captured.err
    assert "missing input: b" in captured.out
