"""Shared job settings and the size thresholds used to choose between execution plans."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Chart bucket size, chart tick interval, and the lookback window for current values.
BUCKET_SECONDS = 10
TICK_SECONDS = 60
LOOKBACK_SECONDS = 10

# A report's path within its folder, and the label columns that precede its metrics.
RESULTS_FOLDER = "query_results"
REPORT_NAME = "all_hosts_output.csv"
REPORT_FILE = f"{RESULTS_FOLDER}/{REPORT_NAME}"
REPORT_LABELS = ("Host_alias", "Start_Time", "End_Time")

# The file name of a desk's host config, and the file name suffix of its metric lists.
HOSTS_FILE = "status.conf"
METRIC_LIST_SUFFIX = "_metric_list.txt"

# Default measurements for analyses.
CPU_USER = "netdata.node.cpu.usr"
CPU_SYSTEM = "netdata.node.cpu.sys"
CPU_WAIT = "netdata.node.cpu.wait"

# The attributes in a workload's name that describe the load it generates.
WORKLOAD_PARAMETERS = ("op", "size", "workers")

# The key columns that identify a time series.
SERIES_KEYS = ("db", "host", "measurement")

# The fixed timestamp used as "now" in the ``*_at_snapshot`` jobs to make them reproducible.
SNAPSHOT = datetime(2022, 9, 23, 0, 10, tzinfo=UTC)


@dataclass(frozen=True)
class TimeConfig:
    """The time zone for user input and display, and the seconds trimmed from each period.

    Trimming excludes a test's ramp-up and ramp-down from its aggregates.
    """

    zone: str = "Asia/Tehran"
    trim_start: int = 60
    trim_end: int = 60


DEFAULT_TIME_CONFIG = TimeConfig()


@dataclass(frozen=True)
class Threshold:
    """A configurable size limit for a fast path. Above it, a fallback produces the same result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Size limits for broadcasting one side of a join and for inlining a settings table as a literal.
BROADCAST_BYTES = Threshold("spark.loadlens.broadcastBytes", 64 << 20)
INLINE_ROWS = Threshold("spark.loadlens.inlineRows", 2_000)

# Skew handling: the group size below which splitting never helps, and the maximum unsplit size.
HOT_ROWS = Threshold("spark.loadlens.hotRows", 50_000)
GROUP_ROWS = Threshold("spark.loadlens.groupRows", 2_000_000)

# Maximum fan-out of a sample to overlapping windows or duplicate targets without pre-aggregation.
FAN_OUT = Threshold("spark.loadlens.fanOut", 16)

# Maximum lines in a text file sorted by a single task, and the file split size for parsing.
FILE_LINES = Threshold("spark.loadlens.fileLines", 500_000)
FILE_BYTES = Threshold("spark.loadlens.fileBytes", 16 << 20)

# Number of requests each task sends before the responses are persisted.
WAVE_REQUESTS = Threshold("spark.loadlens.waveRequests", 10_000)

# Bytes per task (about a million stored samples), and the cap on an estimated task count.
_STORED_BYTES_PER_TASK = 6 << 20
_MAX_ESTIMATED_TASKS = 2_000


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use every core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def num_partitions_for_table(table: DataFrame) -> int:
    """Estimate the partition count needed to aggregate a stored table without spilling."""
    stored_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    estimated_partitions = min(
        stored_bytes // _STORED_BYTES_PER_TASK, _MAX_ESTIMATED_TASKS
    )
    return max(estimated_partitions, num_shuffle_partitions(table.sparkSession))


def num_partitions_for_rows(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return the partition count for ``num_rows``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (1 + num_rows // (cores * rows_per_task))
