"""Shared cluster storage and file utilities built on the Hadoop FileSystem API."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# A task's open files buffer at most 128 MB in total, the default size of one Parquet row group.
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = (128 << 20) // _MAX_OPEN_FILES


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a new one until the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="loadlens-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path on shared storage for this job run."""
    if out_dir is not None:
        return str(out_dir)
    return f"{get_shared_root(spark)}/loadlens/{job_name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and observe ``metrics`` in one pass. Task retries may double-count."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def write_partitioned(frame: DataFrame, path: str, column: str) -> None:
    """Write a new Parquet table partitioned by ``column``, using concurrent output writers.

    By default, Spark first sorts all of a task's rows by ``column``. Here it sorts only the rows
    that remain once a task reaches the open file limit.
    """
    spark = frame.sparkSession
    # This setting is session-scoped. Clone the session to avoid affecting other threads' writes.
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, frame._jdf.logicalPlan()
    )
    writer = DataFrame(jdf, spark).write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy(column).parquet(path)


@contextmanager
def staged(frame: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``frame``, partitioned by ``column`` for partition pruning."""
    spark = frame.sparkSession
    scratch = ScratchFolder(spark, get_shared_root(spark), "staged")
    try:
        write_partitioned(frame, scratch.path, column)
        yield spark.read.schema(frame.schema).parquet(scratch.path)
    finally:
        scratch.discard()


class StoragePath:
    """A path on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme, not percent-encoded."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        children = self._fs.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. It must not already exist."""
        tmp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(tmp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(tmp_path, self._path):
            raise FileExistsError(self.qualified)


class ScratchFolder(StoragePath):
    """A uniquely named directory for this run, and the only path type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
