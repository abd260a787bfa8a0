"""Tests for approximate aggregation error bounds and model accuracy on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from loadlens.plans.discovery.inventory import approx_series_counts
from loadlens.plans.learning.cpu import learn_cpu_from_workload, predict_cpu
from loadlens.plans.learning.profiles import (
    PROFILE_FEATURES,
    assign_groups,
    learn_host_groups,
)
from loadlens.plans.learning.trends import learn_warmup_trim
from loadlens.plans.series.fleet import approx_fleet_bands
from loadlens.plans.series.ranges import WRITE_LATENCY, approx_range_percentiles
from loadlens.settings import CPU_USER
from loadlens.statements import load_statement
from tests.building import (
    NOON,
    make_df,
    on_clock,
    make_point,
    make_stage_line,
    make_target,
    write_tables,
)
from tests.comparing import connect_duckdb
from tests.reading import rows


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write a dataset with enough series and values per group to exceed sketch capacity."""
    rng = random.Random(5)
    points = [
        make_point(100, rng.paretovariate(1), measurement=WRITE_LATENCY)
        for _ in range(60_000)
    ]
    points += [make_point(i % 70, rng.random(), f"host{i // 2}") for i in range(40_000)]
    points += [
        make_point(i % 3 * 86_400, None, measurement=f"a.b.{i // 2}")
        for i in range(20_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        points=points,
        targets=[make_target(1, "h1")],
        time_ranges=[(1, on_clock(0), on_clock(600))],
        metric_lists=[(1, "max", CPU_USER)],
    )


@pytest.fixture(params=["dense_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_ranks_within(actual, exact, quantiles, rank_error):
    assert len(actual) == len(exact)
    for row, (*key, values) in zip(actual, sorted(exact), strict=True):
        assert list(row[:-3]) == [*key, len(values)]
        for estimate, quantile in zip(row[-3:], quantiles, strict=True):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + rank_error) * len(values)
            assert upper_rank >= (quantile - rank_error) * len(values)


def test_range_percentiles_are_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT target_id, range_id, measurement, list(value ORDER BY value)
        FROM ({load_statement("range_samples")})
        WHERE starts_with(measurement, 'netdata.proxy.latency.')
        GROUP BY ALL
    """)
    actual = rows(approx_range_percentiles(spark, data_dir))
    assert_ranks_within(actual, exact.fetchall(), (0.5, 0.95, 0.99), 0.005)


def test_fleet_bands_are_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH levels AS (
            SELECT db, host, measurement, epoch(date_trunc('minute', ts)) AS t, max(value) AS level
            FROM ({load_statement("samples")}) SEMI JOIN metric_lists USING (measurement)
            WHERE host IS NOT NULL
            GROUP BY ALL
        )
        SELECT measurement, t, list(level ORDER BY level) FROM levels GROUP BY ALL
    """)
    bands = rows(approx_fleet_bands(spark, data_dir))
    actual = [
        (measurement, minute.timestamp(), *rest) for measurement, minute, *rest in bands
    ]
    assert_ranks_within(actual, exact.fetchall(), (0.05, 0.5, 0.95), 0.01)


def test_series_counts_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH labelled AS (
            SELECT *, array_to_string(string_split(measurement, '.')[:2], '.') AS family,
                   unnest([ts::DATE::VARCHAR, 'all']) AS period
            FROM ({load_statement("utc_points")})
            WHERE host IS NOT NULL
        )
        SELECT family, period, count(*), count(DISTINCT (db, host, measurement)),
               count(DISTINCT measurement)
        FROM labelled
        GROUP BY ALL
    """)
    actual = rows(approx_series_counts(spark, data_dir))
    for row, expected in zip(actual, sorted(exact.fetchall()), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def load_tests(data_dir, held_out_offset=0):
    """Write runs whose CPU usage depends on the workload name, including a few malformed names."""
    rng, runs, points = random.Random(2), [], []
    for run_id in range(1, 301):
        op = rng.choice(["read", "write"])
        workers = rng.choice([1, 4, 16, 64])
        workload = f"b#op:{op}#size:{rng.choice(['4k', '1m'])}#workers:{workers}#.xml"
        malformed_names = [
            "",
            "smoke.xml",
            "#workers:0#size:#",
            f"#workers:{'9' * 400}#",
        ]
        runs.append(
            (
                run_id,
                f"db{run_id}",
                malformed_names[run_id % 4] if run_id % 37 == 0 else workload,
                NOON,
            )
        )
        cpu = 10 + (4 if op == "read" else 9) * math.log2(workers) + rng.gauss(0, 1)
        cpu += held_out_offset * (run_id % 5 == 0)
        points += [
            make_point(100, value, None, db=f"db{run_id}")
            for value in (cpu - 1, cpu + 1, math.nan)
        ]
    logs = [
        (run[0], 1, make_stage_line("main", on_clock(0), on_clock(300))) for run in runs
    ]
    return write_tables(data_dir, runs=runs, points=points, stage_logs=logs)


def test_cpu_model_beats_mean_baseline_without_data_leakage(spark, tmp_path):
    runs = rows(
        learn_cpu_from_workload(spark, load_tests(tmp_path / "data"), str(tmp_path))
    )
    _, held_out, actual, predicted = map(np.array, zip(*runs, strict=True))
    assert held_out.sum() == 60
    baseline_error = np.linalg.norm(actual[held_out] - actual[~held_out].mean())
    assert np.linalg.norm((actual - predicted)[held_out]) < 0.4 * baseline_error

    perturbed_runs = rows(
        learn_cpu_from_workload(spark, load_tests(tmp_path / "spoiled", 1000))
    )
    assert [run[3] for run in perturbed_runs] == pytest.approx(predicted)

    workloads = [(f"new#op:write#size:4k#workers:{workers}#",) for workers in (4, 64)]
    predictions_df = predict_cpu(
        make_df(spark, workloads, "workload string"), str(tmp_path)
    )
    assert [cpu for _, cpu in rows(predictions_df)] == pytest.approx([28, 64], abs=2)


def test_cpu_model_handles_zero_or_one_training_run(spark, tmp_path):
    write_tables(tmp_path, points=[make_point(100, 30)])
    for run_id, expected in [(5, [None]), (6, [30, 30])]:
        log = (run_id, 1, make_stage_line("main", on_clock(0), on_clock(300)))
        write_tables(tmp_path, runs=[(run_id, "lab", "w.xml", NOON)], stage_logs=[log])
        assert [
            run[3] for run in rows(learn_cpu_from_workload(spark, str(tmp_path)))
        ] == expected


def test_warmup_trim_handles_outliers_and_breaks_ties_by_shortest_warmup(
    spark, tmp_path
):
    curves = [[1, 1, 1, 9, 9, 9, 9], [1e100, 2, 2, 2, 2, 2], [0.1] * 9, [1, 9, 9, 9, 9]]
    data_dir = write_tables(
        tmp_path,
        runs=[(run_id, f"db{run_id}", "w.xml", NOON) for run_id in range(4)],
        stage_logs=[
            (run_id, 1, make_stage_line("main", on_clock(0), on_clock(300)))
            for run_id in range(4)
        ],
        points=[
            make_point(10 * i, value, db=f"db{run_id}")
            for run_id, curve in enumerate(curves)
            for i, value in enumerate(curve)
        ],
    )
    warmup_df = learn_warmup_trim(spark, data_dir).select(
        "run_id", "warmup_seconds", "steady_level"
    )
    assert rows(warmup_df) == [(0, 30, 9), (1, 10, 2), (2, 10, pytest.approx(0.1))]


def test_host_groups_recover_synthetic_clusters(spark, tmp_path):
    rng = random.Random(4)
    centroids = {"idle": (2, 1), "proxy": (60, 3), "store": (9, 30), "hot": (90, 40)}
    points = []
    for host in (f"{label}-{i}" for label in centroids for i in range(30)):
        profile = [*(rng.gauss(mean, 1) for mean in centroids[host.split("-")[0]]), 0.1]
        sample_count = 29 if host.endswith("-0") else rng.randint(30, 40)
        for measurement, level in zip(PROFILE_FEATURES.values(), profile, strict=True):
            points += [
                make_point(0, value, host, measurement)
                for value in [*[level] * sample_count, math.inf]
            ]
    groups_df = learn_host_groups(
        spark, write_tables(tmp_path / "data", points=points), str(tmp_path)
    )
    assignments = rows(groups_df)
    label_group_pairs = {
        (host.split("-")[0], group) for _, host, *_, group in assignments
    }
    assert len(assignments) == 4 * 29
    assert sorted(group for _, group in label_group_pairs) == [1, 2, 3, 4]
    assert rows(assign_groups(groups_df.drop("group_no"), str(tmp_path))) == assignments


def test_host_groups_handle_zero_or_one_host(spark, tmp_path):
    assert rows(learn_host_groups(spark, write_tables(tmp_path))) == []
    write_tables(
        tmp_path,
        points=[
            make_point(0, 5, measurement=name) for name in PROFILE_FEATURES.values()
        ]
        * 30,
    )
    assert rows(learn_host_groups(spark, str(tmp_path))) == [("lab", "h1", 5, 5, 5, 1)]


def test_models_meet_quality_thresholds_on_fleet_data(spark, data_root):
    runs = learn_cpu_from_workload(spark, str(data_root / "sf0.1")).toPandas()
    held_out = runs[runs.held_out]
    train_mean = runs[~runs.held_out].actual_cpu.mean()
    assert len(held_out) >= 100
    error = np.linalg.norm(held_out.actual_cpu - held_out.predicted_cpu)
    assert error <= 0.7 * np.linalg.norm(held_out.actual_cpu - train_mean)

    hosts = learn_host_groups(spark, str(data_root / "sf0.1")).toPandas()
    profiles = hosts[list(PROFILE_FEATURES)]
    standardized = (profiles - profiles.mean()) / profiles.std()
    residuals = standardized - standardized.groupby(hosts.group_no).transform("mean")
    assert set(hosts.group_no) == {1, 2, 3, 4}
    assert (residuals**2).sum().sum() <= 0.4 * (standardized**2).sum().sum()
