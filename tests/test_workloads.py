"""Tests for workload result directories and exports across reruns and interruptions, using synthetic logs."""

import itertools
import random

import pytest

from loadlens.operators.runs import assign_unique_result_dirs
from loadlens.plans.workloads.export import export_run_points, restore_run
from loadlens.plans.workloads.periods import workload_result_dirs, workload_windows
from loadlens.plans.workloads.report import workload_report
from loadlens.settings import CPU_USER, REPORT_FILE
from tests.building import (
    at,
    make_df,
    on_clock,
    make_point,
    make_stage_line,
    make_target,
    write_tables,
)
from tests.reading import read_file_lines, rows, read_sorted_rows

FIRST_STAGE = make_stage_line("s1-main", on_clock(0), on_clock(300))
SECOND_STAGE = make_stage_line("s2-main", on_clock(300), on_clock(600))
POINTS = [
    make_point(30, 90),
    make_point(100, 4),
    make_point(100, 4),
    make_point(400, 7),
    make_point(600, None, None),
]


def make_submission_row(run_id, offset_seconds, db="lab"):
    return run_id, db, "soak#op:read#.xml", at(offset_seconds)


def accepted(run_id):
    return run_id, 1, f"Accepted with ID: w{run_id}"


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        points=POINTS,
        targets=[make_target(1, "h1")],
        metric_lists=[(1, "max", CPU_USER)],
        runs=[
            make_submission_row(1, 0),
            make_submission_row(2, 10),
            make_submission_row(3, 20),
            make_submission_row(4, 0, "bare"),
        ],
        submit_logs=[accepted(1), (2, 1, "refused"), accepted(3), accepted(4)],
        stage_logs=[
            (1, 2, SECOND_STAGE),
            *[(1, 1, FIRST_STAGE)] * 2,
            (4, 1, FIRST_STAGE),
        ],
    )


def test_time_files_can_be_limited_to_first_main_stage(spark, data_dir, tmp_path):
    workload_windows(spark, data_dir, str(tmp_path))
    assert sorted(path.name for path in (tmp_path / "runs").iterdir()) == ["1", "4"]
    assert read_file_lines(tmp_path / "runs/1/time.txt") == [
        f"{on_clock(0)},{on_clock(600)}"
    ]
    workload_windows(spark, data_dir, str(tmp_path), first_stage_only=True)
    assert read_file_lines(tmp_path / "runs/1/time.txt") == [
        f"{on_clock(0)},{on_clock(300)}"
    ]


def test_run_without_workload_id_does_not_consume_dir_suffix(spark, data_dir, tmp_path):
    result_dirs_df = workload_result_dirs(spark, data_dir, str(tmp_path)).select(
        "run_id", "result_dir"
    )
    assert rows(result_dirs_df)[:3] == [
        (1, "soak#op:read#"),
        (2, None),
        (3, "soak#op:read#_1_"),
    ]
    assert read_sorted_rows(tmp_path / "skipped_runs", "run_id") == [(2,)]


def test_rerun_skips_completed_runs_and_preserves_dir_names(
    spark, data_dir, tmp_path, stop_at_commit
):
    workload_report(spark, data_dir, str(tmp_path))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "runs").rglob("*.*")
    }
    write_tables(
        tmp_path / "data",
        runs=[make_submission_row(5, -100)],
        submit_logs=[accepted(5)],
        stage_logs=[(3, 1, FIRST_STAGE), (5, 1, SECOND_STAGE)],
    )
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        workload_report(spark, data_dir, str(tmp_path))
    report_df = workload_report(spark, data_dir, str(tmp_path)).select(
        "run_id", "result_dir", "value"
    )
    base_name = "soak#op:read#"
    assert rows(report_df) == [
        (1, base_name, 7),
        (3, f"{base_name}_1_", 4),
        (5, f"{base_name}_2_", 7),
    ]
    [rewritten_path] = [
        path
        for path in original_mtimes
        if path.stat().st_mtime_ns != original_mtimes[path]
    ]
    assert rewritten_path == tmp_path / f"runs/lab/{base_name}_1_/stages.csv"
    assert read_file_lines(rewritten_path) == [FIRST_STAGE]


def test_workload_name_colliding_with_suffixed_name_gets_unique_dir(spark, tmp_path):
    workloads = ["x", "x", "x_1_", "x_2_", "x", "x_1_"]
    for start, stop in ((0, 4), (4, 6)):
        run_ids = range(start, stop)
        data_dir = write_tables(
            tmp_path / "data",
            runs=[
                (run_id, "lab", f"{workloads[run_id]}.xml", at(run_id % 4))
                for run_id in run_ids
            ],
            submit_logs=list(map(accepted, run_ids)),
            stage_logs=[
                (run_id, 1, make_stage_line("main", on_clock(run_id), on_clock(600)))
                for run_id in run_ids
            ],
        )
        workload_report(spark, data_dir, str(tmp_path))
    for run_id, name in enumerate(["x", "x_1_", "x_1__1_", "x_2_", "x_3_", "x_1__2_"]):
        result_dir = tmp_path / "runs/lab" / name
        assert read_file_lines(result_dir / "time.txt") == [
            f"{on_clock(run_id)},{on_clock(600)}"
        ]
        assert (
            len(read_file_lines(result_dir / "stages.csv"))
            == len(read_file_lines(result_dir / REPORT_FILE))
            == 1
        )


def test_result_dirs_match_sequential_assignment_of_first_available_name(either):
    rng = random.Random(0)
    runs = []
    run_id_by_dir = {}
    for run_id in range(1500):
        suffixes = (
            f"_{rng.choice([1, 1, 2, 3, 0, '01'])}_"
            for _ in range(rng.choice([0, 1, 2, 3]))
        )
        db, base_name = str(rng.randrange(40)), "x" + "".join(suffixes)
        candidates = (
            f"{base_name}_{i}_" if i else base_name for i in itertools.count()
        )
        run_id_by_dir[
            db, next(name for name in candidates if (db, name) not in run_id_by_dir)
        ] = run_id
        runs.append((run_id, db, base_name))
    result_dirs_df = assign_unique_result_dirs(
        make_df(either, runs, "run_id int, db string, base_name string"), ["run_id"]
    )
    assert rows(result_dirs_df.select("run_id", "db", "result_dir")) == [
        (run_id, *dir_key) for dir_key, run_id in run_id_by_dir.items()
    ]


def test_exports_resume_and_restore_per_run(spark, data_dir, tmp_path, stop_at_commit):
    output_dir = str(tmp_path)
    export_run_points(spark, data_dir, output_dir)
    write_tables(tmp_path / "data", stage_logs=[(3, 1, SECOND_STAGE)])
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        export_run_points(spark, data_dir, output_dir)
    manifest = rows(export_run_points(spark, data_dir, output_dir))
    files = sorted(tmp_path.rglob("*"))
    assert [entry[:2] for entry in manifest] == [(1, 5), (3, 2), (4, 0)]
    assert rows(export_run_points(spark, data_dir, output_dir)) == manifest
    assert sorted(tmp_path.rglob("*")) == files
    assert len(read_sorted_rows(tmp_path / "points", "run_id")) == 7

    assert rows(restore_run(spark, output_dir, 1)) == [POINTS[-1], *POINTS[:-1]]
    assert rows(restore_run(spark, output_dir, 4)) == []
    with pytest.raises(KeyError):
        restore_run(spark, output_dir, 2)
