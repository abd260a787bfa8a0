"""Tests for fetching from time-series servers, using mocked responses and failures."""

import io
import json
import socket
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from loadlens.plans.loading.remote import fetch_remote_series
from loadlens.plans.loading.responses import load_responses
from loadlens.plans.reports.answers import report_from_answers
from loadlens.settings import REPORT_FILE
from loadlens.sources import remote
from loadlens.tasks import fetching
from tests.building import at, on_clock, write_tables
from tests.reading import read_file_lines, rows, read_sorted_rows

TIME_RANGE = (1, on_clock(0), on_clock(600))
TIME_PREDICATE = "AND time >= '2023-01-10T08:31:00Z' AND time <= '2023-01-10T08:39:00Z'"
WINDOW_LABELS = f"{on_clock(60)},{on_clock(540)}"


def make_echo_transport(*reachable_endpoints):
    """Build a fake transport that returns the query as the series name and its length as the value."""

    def transport(url, timeout):
        parts = urlsplit(url)
        if parts.netloc not in reachable_endpoints:
            raise socket.gaierror("unknown name")
        params = parse_qs(parts.query)
        values = [["2023-01-10T08:31:00Z", len(params["q"][0])]]
        series = {
            "name": params["q"][0],
            "columns": ["time", params["db"][0]],
            "values": values,
        }
        return json.dumps({"results": [{"series": [series]}]})

    return transport


def fetch_bodies_or_errors(transport, urls):
    requests = pa.record_batch({"endpoint": ["e:1"] * len(urls), "url": urls})
    [batch] = fetching.fetch_all(transport, iter([requests]))
    return [row["body"] or row["error"] for row in batch.to_pylist()]


def test_fetch_lists_all_requests_stores_responses_once_and_retries_on_rerun(
    spark, tmp_path
):
    targets = [
        *[(1, "up:1", "a&b", "h/1", None), (2, "up:1", "a&b", "h/1", "again")],
        *[(3, "down:1", "lab", "h2", None), (4, "up:1", "lab", "h[", None)],
        (5, "up:1/admin?", "lab", "h1", None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        targets=targets,
        time_ranges=[TIME_RANGE, (2, *TIME_RANGE[1:])],
        metric_lists=[
            (1, "max", r"cpu.\w*"),
            (2, "drop", "cpu"),
            (3, "max", r"cpu.\w*"),
        ],
    )

    def fetch(*reachable_endpoints):
        transport = make_echo_transport(*reachable_endpoints)
        requests_df = fetch_remote_series(
            spark, data_dir, str(tmp_path), transport=transport
        )
        assert requests_df.count() == 5 * 2 * 3
        return rows(
            requests_df.filter("metric_id != 2")
            .select("target_id", "status", "error")
            .distinct()
        )

    stored_rows = [(1, "stored", None), (2, "stored", None)]
    invalid_rows = [(4, "invalid", None)]
    invalid_rows.append((5, "invalid", None))
    assert fetch("up:1") == [*stored_rows, (3, "failed", "unknown name"), *invalid_rows]
    assert fetch("down:1") == [*stored_rows, (3, "stored", None), *invalid_rows]
    first_row, second_row = rows(
        load_responses(spark, str(tmp_path)).select("server", "fn", "measurement")
    )
    assert second_row[:2] == ("h2", "lab")
    assert first_row == (
        "h/1",
        "a&b",
        r'SELECT max("value") FROM /cpu.\w*/ WHERE "host" =~ /^(?:h\x2f1)$/ '
        f"{TIME_PREDICATE} GROUP BY time(10s) fill(none)",
    )


def test_interrupted_fetch_keeps_responses_from_completed_batches(
    cramped, tmp_path, monkeypatch
):
    targets = [(i, "up:1", "lab", f"h{i}", None) for i in range(12)]
    tables = {
        "targets": targets,
        "time_ranges": [TIME_RANGE],
        "metric_lists": [(1, "max", "cpu")],
    }
    job_args = (cramped, write_tables(tmp_path / "data", **tables), str(tmp_path))
    batch_fetchers = iter([remote._fetch] * 2)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(remote, "_fetch", lambda *args: next(batch_fetchers)(*args))
        fetch_remote_series(*job_args, transport=make_echo_transport("up:1"))
    assert 0 < len(read_sorted_rows(tmp_path / "responses.parquet", "server")) < 12
    fetch_remote_series(*job_args, transport=make_echo_transport("up:1"))
    assert len(read_sorted_rows(tmp_path / "responses.parquet", "server")) == 12


@pytest.mark.parametrize("failures", [1, 3, 4, 7])
def test_all_requests_succeed_after_server_recovers(monkeypatch, failures):
    monkeypatch.setattr(fetching.time, "sleep", lambda seconds: None)
    outage = iter([True] * failures)

    def transport(url, timeout):
        if next(outage, False):
            raise TimeoutError("timed out")
        return url

    assert fetch_bodies_or_errors(transport, list("abcdef")) == list("abcdef")


def test_requests_get_one_short_attempt_after_retries_are_exhausted(monkeypatch):
    monkeypatch.setattr(fetching.time, "sleep", lambda seconds: None)
    calls = []

    def transport(url, timeout):
        calls.append((url, timeout))
        raise TimeoutError("timed out")

    assert fetch_bodies_or_errors(transport, list("abc")) == ["timed out"] * 3
    assert calls == [*[("a", 60)] * 4, ("b", 5), ("c", 5)]


def test_dns_failure_is_cached_across_requests():
    requested_urls = []
    urls = list(map(str, range(200)))

    def transport(url, timeout):
        requested_urls.append(url)
        raise socket.gaierror("unknown name")

    assert fetch_bodies_or_errors(transport, urls) == ["unknown name"] * 200
    assert requested_urls == ["0", "199"]


def test_all_requests_succeed_after_dns_recovers():
    outage = iter([True])

    def transport(url, timeout):
        if next(outage, False):
            raise socket.gaierror("unknown name")
        return url

    assert fetch_bodies_or_errors(transport, list("abcdef")) == list("abcdef")


def test_batch_size_grows_while_no_responses_are_stored(cramped, tmp_path, monkeypatch):
    targets = [(i, "down:1", "lab", f"h{i}", None) for i in range(60)]
    tables = {
        "targets": targets,
        "time_ranges": [TIME_RANGE],
        "metric_lists": [(1, "max", "cpu")],
    }
    data_dir = write_tables(tmp_path, **tables)
    fetch_calls = []
    original_fetch = remote._fetch
    monkeypatch.setattr(
        remote,
        "_fetch",
        lambda *args: fetch_calls.append(args) or original_fetch(*args),
    )
    requests_df = fetch_remote_series(
        cramped, data_dir, transport=make_echo_transport()
    )
    assert (
        rows(requests_df.select("status", "error")) == [("failed", "unknown name")] * 60
    )
    assert len(fetch_calls) == 4


@pytest.mark.parametrize(
    ("raised", "error"),
    [
        (HTTPError("", 400, "refused", None, io.BytesIO()), ValueError),
        (HTTPError("", 429, "refused", None, io.BytesIO()), OSError),
        (HTTPError("", 503, "refused", None, io.BytesIO()), OSError),
        (URLError(socket.gaierror("unknown name")), socket.gaierror),
    ],
)
def test_only_transient_errors_are_retryable(monkeypatch, raised, error):
    def failing_urlopen(url, timeout):
        raise raised

    monkeypatch.setattr(fetching, "urlopen", failing_urlopen)
    with pytest.raises(error):
        fetching.http_get("http://tsdb.example:1/query", 1)


def test_http_get_decodes_response_body(monkeypatch):
    monkeypatch.setattr(
        fetching, "urlopen", lambda url, timeout: io.BytesIO("ü".encode())
    )
    assert fetching.http_get("http://tsdb.invalid:1/query", 1) == "ü"


def test_report_uses_latest_successful_recorded_response_per_request(spark, tmp_path):
    def make_body(value):
        return json.dumps(
            {"results": [{"series": [{"values": [["any", value], ["more", 99]]}]}]}
        )

    attempts = [
        ("a", 1, make_body(1)),
        ("a", 2, make_body(2)),
        ("a", 2, make_body(3.5)),
        ("a", 3, "{"),
    ]
    attempts += [
        ("b", 1, make_body(1)),
        ("b", 2, make_body("2")),
        ("c", 1, '{"results":[{"error":null}]}'),
    ]
    responses = [
        (i, "e:1", "lab", host, "max", "m", at(60), at(540), 0, at(fetched_at), body)
        for i, (host, fetched_at, body) in enumerate(attempts)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        recorded_answers=responses,
        targets=[(i, "e:1", "lab", host, None) for i, host in enumerate("abc.")],
        time_ranges=[TIME_RANGE],
        metric_lists=[(1, "max", "m")],
    )
    cells = rows(report_from_answers(spark, data_dir, str(tmp_path)))
    expected = [("ok", 2, 3.5), ("empty", 5, None), ("failed", None, None)]
    assert [cell[-3:] for cell in cells] == [*expected, ("unanswered", None, None)]
    assert read_file_lines(tmp_path / REPORT_FILE)[1:3] == [
        f"a,{WINDOW_LABELS},3.5",
        f"b,{WINDOW_LABELS},",
    ]
    missing = read_sorted_rows(tmp_path / "missing_answers", "target_id", "reason")
    assert missing == [(2, "error: null"), (3, "never asked")]


def test_report_can_query_servers_directly(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        targets=[(1, "up:1", "lab", "a", None), (2, "down:1", "lab", "b", None)],
        time_ranges=[TIME_RANGE],
        metric_lists=[(1, "sum", 'm"')],
    )
    options = {"ask_servers": True, "transport": make_echo_transport("up:1")}
    cells_df = report_from_answers(spark, data_dir, str(tmp_path), **options)
    expected_query = (
        rf'SELECT sum("value") FROM "m\"" WHERE "host" =~ /^(?:a)$/ {TIME_PREDICATE}'
    )
    assert rows(cells_df.select("status", "value")) == [
        ("failed", None),
        ("ok", len(expected_query)),
    ]
    assert read_sorted_rows(tmp_path / "missing_answers", "target_id", "reason") == [
        (2, "unknown name")
    ]
