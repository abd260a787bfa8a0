import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from loadlens import settings
from loadlens.jobs import JOBS
from loadlens.session import local_session
from loadlens.sources import tables
from loadlens.storage import StoragePath
from tests.awkward import build_edge_case_tables
from tests.building import write_tables
from tests.reading import rows

# The suite runs thousands of short jobs, which don't benefit from the JVM's optimizing compiler.
SHORT_JOB_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

# Low thresholds force small test inputs through the code paths for large or skewed data.
LOW_THRESHOLD_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.INLINE_ROWS.key: 0,
    settings.HOT_ROWS.key: 4,
    settings.GROUP_ROWS.key: 250,
    settings.FAN_OUT.key: 1,
    settings.FILE_LINES.key: 4,
    settings.FILE_BYTES.key: 16,
    settings.WAVE_REQUESTS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = local_session(4, SHORT_JOB_CONF | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with small-data optimizations disabled and an unusual time zone."""
    session = spark.newSession()
    for key, value in LOW_THRESHOLD_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that fails the n-th upcoming commit, leaving its rows unpublished."""

    def inject_failure(commit_number: int) -> None:
        original_publish = StoragePath.publish_text
        commit_counter = itertools.count(1)

        def publish_or_fail(path: StoragePath, text: str) -> None:
            if next(commit_counter) == commit_number:
                raise InterruptedError("stopped by the test")
            original_publish(path, text)

        monkeypatch.setattr(StoragePath, "publish_text", publish_or_fail)

    return inject_failure


@pytest.fixture
def worked(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list]:
    """Return a function that runs a named job on the given rows and collects its sorted output."""

    def run_job(name: str, **table_rows: list[tuple]) -> list[tuple]:
        return rows(
            JOBS[name](spark, write_tables(tmp_path_factory.mktemp(name), **table_rows))
        )

    return run_job


@pytest.fixture
def points_read(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Return an accumulator that counts the rows jobs read from ``points`` before filtering."""
    counter = spark.sparkContext.accumulator(0)
    original_read = tables.read_points
    count_row_udf = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        tables,
        "read_points",
        lambda *args: original_read(*args).filter(count_row_udf()),
    )
    return counter


@pytest.fixture
def task_total(spark: SparkSession) -> Callable[[str], int]:
    """Return a function that reports an executor counter's increase since the test started."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    counters = (
        metrics.getSourcesByName("executor").head().metricRegistry().getCounters()
    )
    baseline = {name: counter.getCount() for name, counter in counters.items()}
    return lambda name: counters[name].getCount() - baseline[name]


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
