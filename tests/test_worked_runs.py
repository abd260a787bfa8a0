"""Tests for load test analysis jobs against hand-computed values, using synthetic logs."""

from pytest import approx

from loadlens.settings import CPU_SYSTEM, CPU_USER, CPU_WAIT
from tests.building import at, on_clock, make_point, make_stage_line, make_target


def make_accepted_run_tables(*periods):
    """Build input tables with one accepted run per period and run IDs starting at 1."""
    run_periods = list(enumerate(periods, 1))
    return {
        "runs": [
            (run_id, "lab", "b#op:read#size:4k.xml", at(run_id))
            for run_id, _ in run_periods
        ],
        "submit_logs": [(run_id, 1, f"ID w{run_id}") for run_id, _ in run_periods],
        "stage_logs": [
            (run_id, 1, make_stage_line("main", *map(on_clock, period)))
            for run_id, period in run_periods
        ],
    }


def test_spike_requires_positive_mad_and_value_above_threshold(worked):
    # With median 10 and MAD 1, the spike threshold is 10 + 3.5 / 0.6745 = 15.189.
    values_by_host = {
        "a": [-90, 9, 9, 9, 10, 10, 11, 11, 15.18, 15.2],
        "b": [*[5] * 9, 99],
        "c": [1] * 9,
    }
    points = [
        make_point(100, value, host)
        for host, values in values_by_host.items()
        for value in values
    ]
    metric_lists = [(1, "max", CPU_USER)]
    actual = worked(
        "run_spikes",
        points=points,
        metric_lists=metric_lists,
        **make_accepted_run_tables((0, 600)),
    )
    assert [row[3:] for row in actual] == [(10, 1, 1, 15.2, 15.18), (5, 0, 0, 99, 99)]


def test_host_imbalance_breaks_near_ties_by_host_order(worked):
    levels = {("a", CPU_USER): 8, ("b", CPU_USER): 8 + 4e-9, ("c", CPU_USER): 2}
    levels |= {("a", CPU_WAIT): 0, ("b", CPU_WAIT): 1e-12}
    points = [make_point(100, level, *series) for series, level in levels.items()] * 5
    points += [make_point(100, 99, "too few")] * 4
    assert worked(
        "run_host_imbalance", points=points, **make_accepted_run_tables((0, 600))
    ) == [
        (1, CPU_USER, 3, "a", approx(8), approx(5), approx(1.6)),
        (1, CPU_WAIT, 2, "b", approx(1e-12), 0, None),
    ]


def test_efficiency_compares_throughput_with_sum_of_host_means(worked):
    tables = make_accepted_run_tables((0, 200), (300, 300))
    tables["stage_logs"] += [
        (1, 2, make_stage_line("main", on_clock(0), on_clock(200), 300))
    ] * 2
    points = [
        make_point(60, 1),
        make_point(140, 3),
        make_point(100, 6, "h2"),
        make_point(100, 99, None),
    ]
    actual = worked("workload_efficiency", points=points, **tables)
    assert actual == [(1, 400, 2, 8, 0.25), (2, 100, None, None, None)]


def test_trimmed_window_bounds_are_inclusive(worked):
    points = [
        make_point(0, 10),
        make_point(30, 6, None),
        make_point(140, 2),
        make_point(110, 4),
    ]
    actual = [
        row[1:]
        for row in worked(
            "trim_sensitivity", points=points, **make_accepted_run_tables((0, 200))
        )
    ]
    assert actual == [(0, 4, 5.5), (30, 3, 4), (60, 2, 3), (90, 1, 4), (120, 0, None)]


def test_merged_report_includes_parameters_and_peaks(worked):
    points = [
        make_point(59, 99),
        make_point(60, 4),
        make_point(70, 2, measurement=CPU_SYSTEM),
    ]
    tables = make_accepted_run_tables((0, 600), (0, 100)) | {
        "points": points,
        "targets": [make_target(1, "h1", "")],
    }
    labels = (1, "read", None, None, "h1")
    actual = worked("workload_report_merged", **tables)
    assert actual == [(1, *labels, 4, 2, None), (2, *labels, None, None, None)]


def test_stage_window_spans_log_lines_with_valid_start_and_end(worked):
    tables = make_accepted_run_tables((0, 100))
    end_times = [(2, on_clock(300)), (3, "never")]
    tables["stage_logs"] += [
        (1, line_no, make_stage_line("main", on_clock(200), end))
        for line_no, end in end_times
    ]
    points = [
        make_point(0, 1),
        make_point(150, 2),
        make_point(300, 6),
        make_point(301, 99),
    ]
    assert worked("stage_report", points=points, **tables) == [
        (1, "main", "h1", 3, 3, 6)
    ]


def test_repeated_runs_are_weighted_equally(worked):
    points = [
        make_point(100, 1),
        make_point(110, 3),
        make_point(400, 8),
        make_point(100, 5, "once"),
    ]
    actual = worked(
        "repeat_run_spread",
        points=points,
        **make_accepted_run_tables((0, 200), (300, 500)),
    )
    assert [row[2:] for row in actual] == [("h1", 2, 5, 2, 8, 4)]


def test_trimmed_samples_are_excluded_from_busy_and_idle_means(worked):
    points = [
        make_point(-1, 1),
        make_point(0, 99),
        make_point(100, 8),
        make_point(200, 99),
        make_point(201, 3),
    ]
    actual = worked(
        "run_versus_idle",
        points=[*points, make_point(99, 5, "h2")],
        **make_accepted_run_tables((0, 200)),
    )
    assert actual == [(1, "h1", 8, 2, 4), (1, "h2", 5, None, None)]


def test_overlap_groups_are_transitive_and_exclude_adjacent_runs(worked):
    tables = make_accepted_run_tables(
        (150, 300), (0, 100), (50, 200), (60, 70), (300, 400), (80, 80)
    )
    expected = [
        (1, 1, 50, 1),
        (2, 2, 50, 1),
        (3, 3, 100, 1),
        (4, 2, 10, 1),
        (5, 0, 0, 5),
    ]
    assert worked("overlapping_runs", **tables) == expected
