"""Small edge-case tables. All names, logs and malformed responses are synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from loadlens.settings import CPU_SYSTEM, CPU_USER, CPU_WAIT, REPORT_FILE
from tests.building import make_stage_line

# A 20-minute window that ends at the snapshot time and crosses midnight UTC.
_START = datetime(2022, 9, 22, 23, 50, tzinfo=UTC)
_START_LOCAL = datetime(2022, 9, 23, 3, 20)
_DURATION_SECONDS = 1200

_OTHER_DB = "läb 2/.."
_PUT = "netdata.proxy.latency.put"
_ERRORS = "netdata.proxy.errors"
_FILL = "netdata.volume.data.fill"
_LONG_HOST = "storage-rack-eleven-07"
_LABELS = "Host_alias,Start_Time,End_Time"


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    runs, submit_logs, stage_logs = _runs(rng)
    tables = {
        "points": _points(rng),
        "targets": _targets(),
        "time_ranges": _time_ranges(),
        "metric_lists": _metric_lists(),
        "transform_specs": _transform_specs(),
        "config_files": list(_config_files().items()),
        "result_files": [
            (path, _START, text) for path, text in _result_files(rng).items()
        ],
        "runs": runs,
        "submit_logs": submit_logs,
        "stage_logs": stage_logs,
        "responses": _responses(),
        "rule_files": list(_rule_files().items()),
        "recorded_answers": _recorded_responses(),
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _local_time(seconds: float) -> datetime:
    return _START_LOCAL + timedelta(seconds=seconds)


def _points(rng: random.Random) -> list[tuple]:
    points = []

    def add_point(
        db: str, host: str | None, measurement: str, seconds: float, value: float
    ) -> None:
        ts = _START + timedelta(seconds=seconds)
        if rng.random() < 0.03:
            value = rng.choice([None, math.nan, math.inf, -math.inf, -0.0, value * 40])
        lag = rng.choice(
            [-3, 0, 10, 120, 600, 600.000001, *(rng.uniform(0, 9) for _ in range(30))]
        )
        days_late = rng.randrange(10) if rng.random() < 0.01 else 0
        points.append(
            (host, db, measurement, ts, value, ts + timedelta(days_late, lag))
        )

    hosts = ["a1", "a2", "A1", " a1\t", "", None, "hôte", _LONG_HOST]
    for db, host in [
        *(("lab", host) for host in hosts),
        (_OTHER_DB, "a1"),
        ("scratch", "a1"),
    ]:
        phase = 2 if host in ("A1", "hôte") else 0
        for second in range(0, _DURATION_SECONDS + 11, 10):
            if 400 < second < 430 or (host == "a2" and 700 < second < 740):
                continue
            add_point(
                db,
                host,
                CPU_USER,
                second,
                40 + 30 * math.sin(second / 90 + phase) + rng.random(),
            )
            add_point(db, host, CPU_WAIT, second, 2.5)
            add_point(
                db,
                host,
                rng.choice([CPU_SYSTEM, f"{CPU_USER}_nice", ""]),
                second,
                rng.random(),
            )
            add_point(db, host, rng.choice([_PUT, _ERRORS]), second, rng.randrange(4))
        for hour in range(-40, 0, rng.choice([1, 2, 5])):
            add_point(
                db,
                host,
                _FILL,
                hour * 3600 + 5,
                50 + hour * phase / 8 + rng.random() / 1000,
            )
    for second in (
        _DURATION_SECONDS - 10.000001,
        _DURATION_SECONDS - 10,
        _DURATION_SECONDS,
        _DURATION_SECONDS + 0.000001,
    ):
        for host in ("a1", "unlisted"):
            add_point(
                "lab", host, f"netdata.box.{host}_{int(second * 1e6)}.cpu", second, 1
            )
    add_point("lab", "a1", f"netdata.box.{'x' * 300}.cpu", _DURATION_SECONDS - 1, 1)
    add_point("lab", "a1", "netdata.case temp, netdata.left", 300, 21)
    for measurement in (CPU_USER, _PUT, _ERRORS):
        for _ in range(700):
            second = rng.uniform(0, _DURATION_SECONDS)
            add_point(
                "lab", "gw", measurement, second, round(rng.lognormvariate(1, 1.5), 2)
            )

    corrections = [(*row[:4], rng.random(), row[5]) for row in rng.sample(points, 60)]
    resent_points = [
        (*row[:4], 1.0, row[5] + timedelta(days=1)) for row in rng.sample(points, 60)
    ]
    hot_key_point = (
        "gw",
        "lab",
        CPU_SYSTEM,
        _START + timedelta(seconds=333),
        7.25,
        _START,
    )
    return [
        *points,
        *corrections,
        *resent_points,
        *[hot_key_point] * (len(points) // 2),
    ]


def _targets() -> list[tuple]:
    rows = [
        ("lab", "a1", "first"),
        ("lab", "a1", "first"),
        ("lab", "a[12]", ""),
        ("lab", "a1|a2|a1|", None),
        ("lab", "a", "only a part of a name"),
        ("lab", "(?i)A\\d", 'a "quoted", alias'),
        ("lab", ".*", "all"),
        ("lab", "gw", "gateway"),
        ("lab", "h\\wte", "no such letter"),
        ("lab", "h.te", "hôte"),
        ("lab", "storage-rack-eleven-\\d+", "long stem"),
        ("lab", "storagex?-.*", "optional letter"),
        ("lab", "a[1", "invalid"),
        ("lab", "a1)|(a2", "valid only once wrapped"),
        ("lab", "", "the empty host"),
        (_OTHER_DB, "a.", "other"),
        ("quiet", "a1", "no samples"),
    ]
    return [(i * 3 - 5, "tsdb.invalid:8000", *row) for i, row in enumerate(rows)]


def _time_ranges() -> list[tuple]:
    spans = [(0, 660), (0, 660), (363, 1277), (240, 360), (300, 419), (900, 100)]
    dst_overlap = (datetime(2022, 9, 21, 23, 30), _local_time(200))
    dst_gap = (datetime(2022, 3, 21, 23, 59, 30), datetime(2022, 3, 22, 0, 30))
    bounds = [
        *((_local_time(start), _local_time(end)) for start, end in spans),
        dst_overlap,
        dst_gap,
    ]
    return [(i - 1, *pair) for i, pair in enumerate(bounds)]


def _metric_lists() -> list[tuple]:
    rows = [
        ("max", CPU_USER),
        ("max", CPU_USER),
        ("max", _PUT),
        ("max", CPU_SYSTEM),
        ("max", "netdata.box.\\w*.cpu"),
        ("mean", "netdata.node.cpu.\\w*"),
        ("mean", CPU_USER),
        ("mean", _FILL),
        ("mean", "broken[\\w*"),
        ("sum", _ERRORS),
        ("sum", CPU_SYSTEM),
        ("sum", "netdata.case temp, netdata.left"),
        ("sum", "never.sent"),
        ("Max", CPU_WAIT),
        ("average", "\\w*"),
        ("median", _PUT),
    ]
    for agg in ("min", "count", "median", "stddev", "spread", "first", "last", "mode"):
        rows += [
            (agg, measurement) for measurement in (_PUT, CPU_WAIT, CPU_SYSTEM, _FILL)
        ]
    return [(i, *row) for i, row in enumerate(rows)]


def _transform_specs() -> list[tuple]:
    rules = [
        ("chain", "sum", "peak", ["max_node.cpu.usr", "max_node.cpu.sys"]),
        ("chain", "avg", "blend", ["sum.peak", "x", "x"]),
        ("twice", "sum", "t", ["x"]),
        ("twice", "avg", "u", ["sum.t", "X"]),
        ("twice", "avg", "u", ["x"]),
        ("shadow", "sum", "old", ["x", "Host_alias"]),
        ("forward", "avg", "a", ["sum.b"]),
        ("forward", "sum", "b", ["x"]),
        ("unknown", "ratio", "r", ["x"]),
        ("no/inputs", "sum", "nothing", []),
    ]
    return [(i, *rule) for i, rule in enumerate(rules)]


def _config_files() -> dict[str, str]:
    hosts = "# hosts\r\n\r\n e:1,lab,a1:one:two \r\ne:1,lab,a[12]:\ne:1,lab,:x\ne:1,lab\n,,,\n"
    time_ranges = [
        f"{_local_time(0)},{_local_time(660)}",
        f"\t{_local_time(363)} , {_local_time(1277)}",
        f"{_local_time(900)},{_local_time(100)}",
        f"{_local_time(0)},{_local_time(660)},",
        "2022-09-21 23:30:00,2022-09-22 00:00:30",
        "2022-03-21 23:59:30,2022-03-22 00:30:00",
        "2023-02-29 10:00:00,2023-03-01 10:00:00",
        "2023-1-5 10:00:00,2023-01-05 24:00:00",
        "2023-01-05T10:00:00,2023-01-05 10:00:60",
        "۲۰۲۳-01-05 10:00:00,2023-01-05 11:00:00",
    ]
    files = {
        "one/status.conf": hosts + "e:1,lab,a[1\ne:1,lab,gw\ne:1, lab,gw\ne:1,lab,gw",
        "one/time_ranges.txt": "\n".join(time_ranges),
        "one/overtime": time_ranges[0],
        "one/time_metric_list.txt": CPU_USER,
        "one/mean_metric_list.txt": f"{CPU_USER}\n # c\n{CPU_USER}\na.\\\\w*\na.\\w*\n\\\\\\\n",
        "one/sum_metric_list.txt": "netdata.case temp, netdata.left\r\n"
        + f"{_ERRORS}\n" * 9,
        "one/max_metric_list.txt": f"box.\\w*.cpu\n{CPU_WAIT}\ncpu.w\\\\w*\nbroken[\\w*",
        "one/_metric_list.txt": "x",
        "one/deep/status.conf": hosts,
        "two/status.conf": hosts,
        "two/max_metric_list.txt": CPU_USER,
        "three/status.conf": "",
        "status.conf": hosts,
        "one/rules/t.txt": "",
        "one/rules/t1.txt": "sum:a-b:c\r\n x \r\n\r\nx\r\n# y",
        "one/rules/t10.txt": "avg-m\nsum.a-b:c\nsum.later\nx",
        "one/rules/t2.txt": "sum-later\navg.m\nsum.later",
        "one/rules/t3.txt": "ratio:r\nx",
        "one/rules/t4.txt": "sum:\nx",
        "one/rules/t5.txt": "sum:lonely\n \n",
        "one/rules/T6.txt": "sum:unseen\nx",
    }
    chained_rules = {
        f"two/chain/t{i:02d}.txt": f"avg:n\navg.n\navg.n\nb{i % 3}" for i in range(12)
    }
    return files | chained_rules


def _rule_files() -> dict[str, str]:
    return {
        "one/cpu/t1.txt": "sum:s\nmean_node.cpu.usr\nsum_proxy.errors\nsum_proxy.errors",
        "one/cpu/t2.txt": "avg-m\nsum.s\nmean_a.\\w*",
        "one/cpu/t3.txt": "avg-m\nsum_proxy.errors",
        "one/case/t1.txt": "sum:s\nMean_node.cpu.usr",
        "one/label/t1.txt": "sum:s\nHost_alias",
        "two/chain/t00.txt": "sum:s\nmax_node.cpu.usr",
    }


def _result_files(rng: random.Random) -> dict[str, str]:
    cells = [
        "",
        "None",
        "null",
        "12",
        "-0.5",
        "+7",
        "1.20e+03",
        ".5",
        "5.",
        "1e999",
        "NaN",
        "inf",
    ]
    cells += [
        " 3",
        "1d",
        "0x1F",
        "1_0",
        "٣",
        '"4"',
        '"a,b"',
        '"say ""hi"""',
        '""',
        "word",
    ]
    headers = [
        f"{_LABELS},max_node.cpu.usr,max_node.cpu.sys,x,X",
        f"{_LABELS},max_node.cpu.sys,max_node.cpu.usr,x,X",
        'x,max_node.cpu.usr,"max_node.cpu.sys",x,sum.old,op,',
        f"{_LABELS},max_node.cpu.usr",
    ]

    def make_report() -> str:
        lines = [
            ",".join(rng.choices(cells, k=rng.choice([0, 2, 7, 7, 7, 9])))
            for _ in range(5)
        ]
        return rng.choice(["\n", "\r\n"]).join(
            [rng.choice(headers), *lines, *lines[:2]]
        )

    folders = [
        "b#op:read#size:4k#workers:8#",
        "b#op:read#size:4k#workers:8#_1_",
        "plain",
    ]
    folders += ["#a:1#b:2", "#a:1#op:x#a:2#", "#:5#", "#k:#"]
    folders += ["#op:a+b%20c ü#", "#a:b:c#", "#a#:x:#"]
    folders += ["".join(rng.choices("#:ab", k=9)) for _ in range(12)]
    roots = ("r1", "#r:2#")
    files = {
        f"{root}/{name}/{REPORT_FILE}": make_report()
        for name in folders
        for root in roots
    }
    return files | {
        f"r1/!#first:empty#/{REPORT_FILE}": "",
        f"r1/#only:header#/{REPORT_FILE}": headers[0],
        f"r3/#all:empty#/{REPORT_FILE}": "",
        f"r4/#blank:header#/{REPORT_FILE}": "\n1,2\n",
        f"r5/#a:1#/{REPORT_FILE}": f"{headers[0]}\nh,s,e,1,2,3,4\n",
        f"r5/#a:2#/{REPORT_FILE}": f"{headers[1]}\nh,s,e,5,,7,8\n",
        "r1/#a:1#b:2/query_results/other.csv": make_report(),
        "r1/#a:1#b:2/query_results/notes.txt": make_report(),
        f"r1/#too:deep#/x/{REPORT_FILE}": make_report(),
        "r1/all_hosts_output-merge.csv": make_report(),
    }


def _runs(rng: random.Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    workloads = ["b#op:read#size:4k#workers:8#.xml"] * 5 + [
        "#op:a.xml#op:b#size:1m.xml",
        "a/b.xml",
    ]
    workloads += ["x.xml", "x.xml", "x_1_.xml", ".xml"]
    periods = [
        (0, 300),
        (300, 600),
        (250, 500),
        (250, 500),
        (700, 700),
        (900, 800),
        (650, 769),
    ]
    periods += [(-100_000, 130), (800, 1100)]
    periods += [
        (start := rng.randrange(600), start + rng.randrange(400)) for _ in range(15)
    ]
    runs, submit_logs, stage_logs = [], [], []
    for i, (start, end) in enumerate(periods):
        run_id = (i - 2) * 40_000 + i
        db = {9: _OTHER_DB, 10: "quiet", 11: "scratch"}.get(i, "lab")
        runs.append(
            (run_id, db, rng.choice(workloads), _START + timedelta(seconds=i % 4))
        )
        submit_lines = ["ID", "", f" Accepted with\tID:  w{i}\t", "INVALID second"]
        submit_logs += [
            (run_id, *line) for line in enumerate(submit_lines[: 2 if i == 12 else 4])
        ]
        midpoint = _local_time((start + end) // 2)
        stage_lines = [
            "stage,label,operation",
            make_stage_line(
                "s1-init", _local_time(start - 40), _local_time(start), "N/A"
            ),
            make_stage_line(
                '"s2,main"', f"{_local_time(start)}\t@ again", midpoint, "9" * 19
            ),
            "",
            make_stage_line("s3-main", midpoint, _local_time(end), i),
            make_stage_line("s4-Main", _local_time(end), "soon"),
            make_stage_line("s5-main ", _local_time(end), _local_time(end + 20)),
        ]
        stage_lines = {
            13: stage_lines[:2],
            14: [*stage_lines, "s6-main,aborted"],
            15: [],
        }.get(i, stage_lines)
        stage_logs += [(run_id, *line) for line in enumerate(stage_lines)]
    stage_logs += [(-1, 1, make_stage_line("main", _local_time(0), _local_time(900)))]
    return runs, submit_logs * 2, stage_logs + stage_logs[:30] + stage_logs[4:5] * 80


def _responses() -> list[tuple]:
    def make_body(*series: object) -> str:
        return json.dumps({"results": [{"statement_id": 0}, {"series": series}]})

    def make_series(values: object, agg: str = "mean") -> dict:
        return {
            "name": CPU_USER,
            "columns": ["time", agg],
            "values": values,
            "tags": {"a": [1]},
        }

    times = [
        f"2022-09-21T19:{minute}:{second}0Z"
        for minute in (29, 30, 31)
        for second in (0, 3)
    ]
    invalid_times = [
        "2023-02-29T00:00:00Z",
        "2023-01-01 00:00:00",
        "2023-01-01T00:00:00.5Z",
        None,
        5,
    ]
    edge_case_values = [None, "2", True, [1], {"a": 1}, 10**30]
    valid_body = make_body(make_series([[time, i / 4] for i, time in enumerate(times)]))
    bodies = [
        valid_body,
        *[
            valid_body.replace("0.25", "7"),
            valid_body.replace("0.5", "null"),
            valid_body.replace("1.0", "1e999"),
        ],
        *[
            None,
            "",
            " ",
            "<html>",
            valid_body[:-2],
            f"{valid_body} x",
            f"{valid_body},{valid_body}",
            f"[{valid_body}]",
            "null",
        ],
        *['{"error":"denied"}', '{"results":[{"error":"timeout"}]}', '{"results":3}'],
        make_body(
            make_series(
                [[time, 1] for time in [*reversed(times), *invalid_times, times[0]]],
                "MAX",
            )
        ),
        make_body(
            make_series(list(zip(times, edge_case_values, strict=True)), "sum"),
            make_series([[times[0]], [], 7]),
        ),
        make_body(
            None,
            3,
            make_series([]),
            make_series(None),
            {"name": "x", "values": [[times[0], 1]]},
        ),
        make_body(
            make_series([[times[0], 1], [times[0], 2]], "min"),
            make_series([[times[0], 3, 4]], "min"),
        ),
    ]
    return [
        (
            i,
            "a[12]/x" if i % 5 == 1 else "a1",
            _START + timedelta(days=400 * (i % 3)),
            body,
        )
        for i, body in enumerate(bodies)
    ]


def _recorded_responses() -> list[tuple]:
    """Build a few request attempts per target for the first time range, with varied bodies."""
    rng = random.Random(3)
    bodies = [
        body and body.replace('{"statement_id": 0}, ', "") for *_, body in _responses()
    ]
    bodies += [
        '{"results":[{}]}',
        '{"results":[]}',
        '{"results":[7]}',
        '{"results":[{"error":0}]}',
    ]
    bounds = (_START + timedelta(seconds=60), _START + timedelta(seconds=600))
    attempts = [
        (
            *target[1:4],
            agg,
            CPU_USER,
            *bounds,
            rng.choice([0, 0, 0, 10]),
            rng.choice(bounds),
            body,
        )
        for target in _targets()
        for agg in ("max", "mean")
        for body in rng.sample(bodies, rng.randrange(5))
    ]
    return [(i, *attempt) for i, attempt in enumerate(attempts)]
