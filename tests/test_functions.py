"""Tests for column expressions, using Python's csv, re and zoneinfo as reference implementations."""

import csv
import random
import re
import statistics
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import array, col, lit

from loadlens.functions import names, numbers, text, times
from tests.building import at, make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_csv_fields_matches_stdlib_csv_reader(spark):
    lines = generate_random_texts('a,,"" ')
    assert evaluate(spark, text.csv_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_line_round_trips(spark):
    records = [
        cells.split("|") for cells in generate_random_texts('a,"|\n ', 500) if cells
    ]
    lines = evaluate(spark, text.csv_line, records, "array<string>")
    assert [next(csv.reader([line])) for line in lines] == records


def test_csv_fields_parses_very_long_quoted_field(spark):
    line = '"' + 'a""' * 50_000 + '",b'
    assert evaluate(spark, text.csv_fields, [line]) == [['a"' * 50_000, "b"]]


def test_folder_attributes_pair_keys_and_values_in_order(spark):
    folders = generate_random_texts("##::ab") + ["#a:1#b:2", "#a:1#b:2#a:3#", "#:5#"]
    key_regex, value_regex = re.compile("(?<=#)[^:]*(?=:)"), re.compile(
        "(?<=:)[^#]*(?=#)"
    )
    expected = [
        dict(zip(key_regex.findall(name), value_regex.findall(name), strict=False))
        for name in folders
    ]
    assert expected[-3:] == [{"a": "1"}, {"a": "3", "b": "2"}, {"": "5"}]
    assert evaluate(spark, names.folder_attributes, folders) == [
        [*attrs.items()] for attrs in expected
    ]
    assert evaluate(spark, names.has_attributes, folders) == list(map(bool, expected))


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12, "-0.5": -0.5, "+.5": 0.5, "5.": 5, "1.20e+03": 1200, "1e-999": 0}
    invalid = [
        "",
        " 1",
        "1\n",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "٣",
        ".",
        "e5",
        None,
    ]
    assert evaluate(spark, numbers.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 13,
    ]


def test_row_sum_and_avg_ignore_nulls(spark):
    arrays = [[1, None, 5], [None], []]
    assert evaluate(spark, numbers.row_sum, arrays, "array<double>") == [6, 0, 0]
    assert evaluate(spark, numbers.row_avg, arrays, "array<double>") == [3, None, None]


def test_row_median(spark):
    arrays = [[3], [4, 1], [5, 1, 3], [7, 7, 1, 9]]
    actual = evaluate(spark, numbers.row_median, arrays, "array<double>")
    assert actual == list(map(statistics.median, arrays))


def test_metric_column_strips_spaces_and_one_leading_prefix(spark):
    measurements = ["netdata.netdata.a b", "app.netdata.x", " netdata.y"]
    actual = evaluate(spark, lambda x: names.metric_column(lit("max"), x), measurements)
    assert actual == ["max_netdata.ab", "max_app.netdata.x", "max_y"]


@pytest.mark.parametrize("zone", ["Asia/Tehran", "Europe/Berlin"])
def test_dst_gaps_and_overlaps_use_pre_transition_offset(either, zone):
    days = [(3, 13), (3, 22), (3, 27), (9, 22), (10, 30)]
    steps = [timedelta(minutes=minutes) for minutes in range(-90, 240, 15)]
    local_times = [datetime(2022, *day) + step for day in days for step in steps]
    instants = [
        local_time.replace(tzinfo=ZoneInfo(zone)).astimezone(UTC)
        for local_time in local_times
    ]
    labels = [
        f"{instant.astimezone(ZoneInfo(zone)):%Y-%m-%d %H:%M:%S}"
        for instant in instants
    ]
    inputs = list(map(str, local_times))
    assert (
        evaluate(either, lambda x: times.to_utc(times.parse_local(x), zone), inputs)
        == instants
    )
    assert (
        evaluate(
            either,
            lambda x: times.format_local_timestamp(x, zone),
            instants,
            "timestamp",
        )
        == labels
    )
    label_arrays = evaluate(
        either,
        lambda x: times.format_local_timestamps(array(x), zone),
        instants,
        "timestamp",
    )
    assert label_arrays == [[label] for label in labels]


def test_timestamps_are_parsed_strictly(either):
    invalid = [
        "2023-02-29 10:00:00",
        "2023-1-10 08:30:00",
        "2023-01-10 24:00:00",
        "2023-01-10",
        "",
    ]
    assert evaluate(either, times.parse_local, invalid) == [None] * 5
    utc_strings = [
        f"{value.replace(' ', 'T')}Z" for value in ["2023-01-10 08:30:00", *invalid]
    ]
    assert evaluate(either, times.parse_utc, utc_strings) == [at(0), *[None] * 5]


def test_minute_ticks_include_end_time_exactly_once(spark):
    end_times = [at(0), at(50), at(120), at(130)]
    start = times.timestamp_literal(at(0))
    actual = evaluate(
        spark, lambda end: times.minute_ticks(start, end), end_times, "timestamp"
    )
    assert actual == [
        list(map(at, offsets))
        for offsets in ([0], [0, 50], [0, 60, 120], [0, 60, 120, 130])
    ]


def test_buckets_round_down_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [
        epoch + timedelta(seconds=offset) for offset in (-10, -0.000001, 0, 9.999999)
    ]
    for column_fn, expected_offsets in [
        (times.bucket_start, (-10, -10, 0, 0)),
        (times.to_half_second, (-10, -0.5, 0, 9.5)),
    ]:
        actual = evaluate(spark, column_fn, timestamps, "timestamp")
        assert actual == [
            epoch + timedelta(seconds=offset) for offset in expected_offsets
        ]
