"""Tests that full-scan jobs keep shuffle bytes per sample low and still match the reference SQL."""

import pyarrow.parquet as pq
import pytest

from loadlens.jobs import JOBS
from tests.building import at, on_clock, make_point, make_target, write_tables
from tests.comparing import assert_matches_reference_sql
from tests.reading import rows

HOSTS = 8
NAMES = ("cpu", "disk", "link")
BUCKETS = 1000
SAMPLE_COUNT = HOSTS * len(NAMES) * BUCKETS


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    points = [
        make_point(
            10 * bucket,
            (bucket * bucket + host) % 1009 / 4 + len(name),
            f"h{host}",
            name,
        )
        for bucket in range(BUCKETS)
        for host in range(HOSTS)
        for name in NAMES
    ]
    corrections = [
        make_point(70, -1, "h1", "cpu", lag=86_400),
        make_point(75, 2, "h1", "cpu", lag=86_400),
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        points=points + corrections,
        targets=[
            *(make_target(i, f"h{i}") for i in range(HOSTS)),
            make_target(HOSTS, "h."),
        ],
        time_ranges=[(1, on_clock(-60), on_clock(10 * BUCKETS + 60))],
        metric_lists=[(i, "max", name) for i, name in enumerate(NAMES)],
    )


@pytest.fixture
def shuffled(spark):
    """Return a function giving shuffle ``Bytes`` or ``Records`` written per sample since test start."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    counters = {
        unit: registry.counter(f"shuffle{unit}Written") for unit in ("Bytes", "Records")
    }
    baseline = {unit: counter.getCount() for unit, counter in counters.items()}
    return lambda unit: (counters[unit].getCount() - baseline[unit]) / SAMPLE_COUNT


def get_compression_codecs(table_dir):
    footers = map(pq.read_metadata, table_dir.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_upsert_reshuffles_only_late_samples(spark, data_dir, shuffled):
    assert_matches_reference_sql(
        JOBS["upsert_points"](spark, data_dir), "upsert_points", data_dir
    )
    assert 0 < shuffled("Bytes") < 25
