"""Tests for time series jobs against hand-computed values."""

from datetime import UTC, date, datetime

from pytest import approx

from loadlens.settings import CPU_USER
from tests.building import NOON, at, on_clock, make_point, make_target

# After trimming, the window runs from second 60 to second 540.
TIME_RANGES = [(1, on_clock(0), on_clock(600))]
NAN = float("nan")


def test_host_grouping_requires_30_shared_buckets_and_is_transitive(worked):
    bucket_ranges = {
        "a": (0, 40),
        "b": (10, 70),
        "c": (40, 75),
        "d": (46, 80),
        "short": (0, 29),
    }
    points = [
        make_point(10 * i, i % 7, host)
        for host, bounds in bucket_ranges.items()
        for i in range(*bounds)
    ]
    points += [make_point(10 * i, 5, "flat") for i in range(80)]
    points += [make_point(10 * i, -(i % 7), "opposite") for i in range(80)]
    assert [row[1:] for row in worked("correlated_host_groups", points=points)] == [
        *[("a", 1, "a", 3), ("b", 2, "a", 3), ("c", 1, "a", 3)],
        *[(host, 0, host, 1) for host in ("d", "flat", "opposite")],
    ]


def test_correlation_is_computed_over_full_history(worked):
    # Each week falls in a different time span. Within a week, all three hosts are perfectly correlated.
    levels_by_host = {"a": (0, 50, 100), "b": (7, 57, 107), "c": (100, 50, 0)}
    points = [
        make_point(604_800 * week + 10 * i, level + i, host)
        for host, weekly_levels in levels_by_host.items()
        for week, level in enumerate(weekly_levels)
        for i in range(10)
    ]
    actual = worked("correlated_host_groups", points=points)
    assert [row[1:4] for row in actual] == [("a", 1, "a"), ("b", 1, "a"), ("c", 0, "c")]


def test_integrals_average_values_per_timestamp_and_interpolate_gaps(worked):
    points = [
        make_point(59, 99),
        make_point(60, 1),
        make_point(60, 3),
        make_point(70, 4),
        make_point(100.5, 0),
    ]
    actual = worked(
        "range_integrals",
        points=[*points, make_point(70, 8, "h2")],
        time_ranges=TIME_RANGES,
    )
    assert [row[4:] for row in actual] == [
        (30 + 61, 40.5, approx(91 / 40.5)),
        (0, 0, None),
    ]


def test_forecast_requires_12_distinct_timestamps_and_upward_trend(worked):
    end = (datetime(2022, 9, 24, tzinfo=UTC) - NOON).total_seconds()

    def make_fill_points(host, hourly_rate, hours_before_end):
        measurement = "netdata.volume.data.fill"
        return [
            make_point(end - 3600 * hour, 90 - hourly_rate * hour, host, measurement)
            for hour in hours_before_end
        ]

    points = [
        *make_fill_points("a", 2, range(1, 13)),
        *make_fill_points("b", 0.0005, range(12)),
    ]
    assert worked(
        "forecast_volume_fill",
        points=points + make_fill_points("c", 1, [*range(11), 0]),
    ) == [
        ("lab", "a", 12, approx(2), approx(90), approx(5)),
        ("lab", "b", 12, approx(0.0005), approx(90), None),
    ]


def test_rates_use_max_per_timestamp_and_counter_rate_is_null_on_reset(worked):
    points = [
        make_point(0, 10),
        make_point(2, 11),
        make_point(2, 14),
        make_point(3, NAN),
        make_point(2.5, 1),
    ]
    actual = [row[3:] for row in worked("series_rates", points=points)]
    assert actual == [(at(2), 4, 2, 2), (at(2.5), -13, -26, None)]


def test_running_totals_aggregate_all_hosts_per_timestamp(worked):
    actual = worked(
        "range_running_totals",
        points=[
            make_point(59, 99),
            make_point(60, 1),
            make_point(60, 2, "h2"),
            *[make_point(540, 4)] * 2,
        ],
        targets=[make_target(1, "h.")],
        time_ranges=TIME_RANGES,
        metric_lists=[(1, "sum", CPU_USER), (2, "sum", CPU_USER)],
    )
    assert [row[3:] for row in actual] == [(at(60), 3, 2), (at(540), 11, 4)]


def test_targets_match_full_host_names_and_unmatched_hosts_are_unlisted(worked):
    points = [
        make_point(0, None, host) for host in ("a", "a", "b", "ab", " A\t", "", None)
    ]
    tables = {
        "points": points,
        "targets": [make_target(1, "b|a"), make_target(2, "c"), make_target(3, "a[")],
    }
    expected = [(1, "ok", ["a", "b"], 3), (2, "dead", [], 0), (3, "invalid", [], 0)]
    assert worked("resolve_target_hosts", **tables) == expected
    unlisted = [(row[1], row[4]) for row in worked("unlisted_hosts", **tables)]
    assert unlisted == [("", False), (" A\t", True), ("ab", False)]


def test_metric_pattern_also_matches_substrings(worked):
    points = [
        make_point(0, 1, host, "a.b", db) for host in ("h1", None) for db in ("x", "y")
    ]
    metric_lists = [(1, "any", "a.b"), (2, "max", "a[")]
    actual = worked(
        "resolve_metric_names",
        points=[*points, make_point(0, 1, "h1", "xa_b")],
        metric_lists=metric_lists,
    )
    assert actual == [(1, "a.b", True, 4, 2), (1, "xa_b", False, 1, 1)]


def test_catalog_measures_gaps_between_all_rows(worked):
    points = [
        make_point(0, 1),
        make_point(0, 1),
        make_point(7.5, NAN),
        make_point(10, 1),
        make_point(3, None, ""),
    ]
    assert [row[3:] for row in worked("series_catalog", points=points)] == [
        (1, 0, 1, at(3), at(3), None),
        (4, 3, 3, at(0), at(10), 7.5),
    ]


def test_coverage_includes_leading_and_trailing_gaps(worked):
    actual = worked(
        "report_coverage",
        points=[
            make_point(100, 1),
            make_point(109, 1),
            make_point(200, 1),
            make_point(400, NAN),
            make_point(541, 1),
        ],
        targets=[make_target(1, "h1"), make_target(2, "h2")],
        time_ranges=[*TIME_RANGES, (2, on_clock(0), on_clock(119))],
        metric_lists=[(1, "max", CPU_USER), (2, "max", r"cpu\w*")],
    )
    assert [row[3:] for row in actual] == [(49, 2, 34), (49, 0, 49)]


def test_arrival_lag_thresholds_are_exclusive(worked):
    lags = [-1, 10, 10.000001, 120, 120.5, 500, *[0] * 94]
    actual = worked(
        "arrival_lag", points=[make_point(0, None, None, lag=lag) for lag in lags]
    )
    assert actual == [("lab", date(2023, 1, 10), 100, 1, 4, 2, 120.5, 500)]


def test_sigma_clipping_iterates_until_convergence(worked):
    # 10,000 masks the outlier 100. Once it is removed, 100 is 4.4 standard deviations from the mean.
    values = [*[1, 3] * 10, 100, 10_000]
    points = [
        make_point(100, value, measurement="netdata.proxy.latency.put")
        for value in values
    ]
    actual = worked(
        "clipped_range_means",
        points=points,
        targets=[make_target(1, "h1")],
        time_ranges=TIME_RANGES,
    )
    assert actual == [(1, 1, 22, 20, 2, 2)]
