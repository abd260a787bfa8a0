"""URLs are matched against the lists in effect at fetch time. All URLs and lists are synthetic."""

import random

from loadlens.llm.url_lists import apply_url_lists, build_validity_intervals
from tests.building import at, make_df
from tests.llm.corpora import with_conflicting_columns
from tests.reading import get_query_plan, rows


def create_list_changes_df(spark, changes):
    records = [
        (*change, None if second is None else at(second)) for *change, second in changes
    ]
    return make_df(
        spark,
        records,
        "list_name string, entry string, action string, effective_at timestamp",
    )


def get_url_verdicts(spark, captures, changes):
    records = [
        (i, url, None if second is None else at(second))
        for i, (url, second) in enumerate(captures)
    ]
    captures_df = with_conflicting_columns(
        make_df(spark, records, "no int, url string, fetched_at timestamp")
    )
    verdicts_df = apply_url_lists(
        captures_df.repartition(3), create_list_changes_df(spark, changes), ["good"]
    )
    assert "Python" not in get_query_plan(
        verdicts_df
    ) and "NestedLoop" not in get_query_plan(verdicts_df)
    actual = rows(
        verdicts_df.select("no", "part", "blocked", "list_name", "rule", "n_matches")
    )
    assert [row[:2] for row in actual] == [(i, "mine") for i in range(len(captures))]
    return [row[2:] for row in actual]


def test_builds_validity_intervals_from_changes(either):
    events = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("remove", 4),
    ]
    events += [
        ("add", 5),
        ("remove", 5),
        ("add", 7),
        ("add", None),
        ("rename", 8),
        (None, 9),
    ]
    changes = [("bad", "HTTP://A.example./x/", *event) for event in events]
    changes += [
        (None, "a.example", "add", 0),
        ("bad", None, "add", 0),
        ("bad", "/x", "add", 0),
    ]
    expected = [
        ("bad", "a.example/x", at(1), at(3)),
        ("bad", "a.example/x", at(7), None),
    ]
    assert (
        rows(build_validity_intervals(create_list_changes_df(either, changes)))
        == expected
    )


def test_most_specific_active_entry_takes_precedence(either):
    changes = [("bad", "a.example", "add", 10), ("bad", "a.example", "remove", 20)]
    changes += [(name, "a.example/ok", "add", 15) for name in ("bad", "good")]
    blocked = (True, "bad", "a.example", 1)
    unmatched = (False, None, None, 0)
    cases = {
        ("http://a.example", 9.999999): unmatched,
        ("http://a.example", 10): blocked,
        ("http://a.example", 20): unmatched,
        ("https://me:pw@WWW.A.example:80/okay?x=/ok#y", 19): blocked,
        (f"http://{'x.' * 2000}a.example{'/x' * 20_000}", 19): blocked,
        ("//a.example//ok/page", 15): (False, "good", "a.example/ok", 3),
        ("http://not-a.example/a.example", 15): unmatched,
        ("http://a.example@b.example/", 15): unmatched,
        ("http://a.example", None): unmatched,
        (None, 15): unmatched,
        ("", 15): unmatched,
    }
    assert get_url_verdicts(either, [*cases] * 2, changes) == [*cases.values()] * 2


def test_either_table_may_be_empty(spark):
    assert get_url_verdicts(spark, [("http://a.example", 1)], []) == [
        (False, None, None, 0)
    ]
    assert get_url_verdicts(spark, [], [("bad", "a.example", "add", 0)]) == []


def test_skewed_host_with_frequent_changes_matches_changelog_replay(either):
    rng = random.Random(0)
    hosts = [*["hot.example"] * 10, *(f"h{i}.example" for i in range(20))]
    changes = [
        ("bad", rng.choice(hosts), rng.choice(["add", "remove"]), rng.randrange(500))
        for _ in range(900)
    ]
    captures = [(rng.choice(hosts), rng.randrange(500)) for _ in range(1500)]

    def is_listed(host, as_of):
        history = [
            (row[3], row[2]) for row in changes if row[1] == host and row[3] <= as_of
        ]
        return max(history, default=(0, "remove"))[1] == "add"

    actual = get_url_verdicts(either, captures, changes)
    assert [verdict[0] for verdict in actual] == [
        is_listed(*capture) for capture in captures
    ]
