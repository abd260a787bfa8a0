"""Read files and folders from storage as ``path`` and ``content`` rows, like the file tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    substr,
)

from loadlens.operators.lookups import single_row_df
from loadlens.settings import FILE_BYTES, num_shuffle_partitions
from loadlens.storage import StoragePath
from loadlens.tasks.filestore import list_subfolders, read_pieces


def read_files_recursive(
    spark: SparkSession, folder: str, name: str = "*"
) -> DataFrame:
    """Recursively read files matching ``name``. Each ``path`` starts with the folder's base name.

    Uses recursive lookup rather than globbing, because Hadoop's globs fail on ``:`` in a name.
    """
    root = require_folder(spark, folder)
    reader = _no_glob_reader(spark).options(
        recursiveFileLookup=True, pathGlobFilter=name
    )
    prefix_length = len(root.rpartition("/")[0]) + 1
    return reader.load(root, "binaryFile").select(
        substr("path", lit(prefix_length + 1)).alias("path"),
        col("modificationTime").alias("modified_at"),
        _decode_content(),
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files, with their qualified ``path`` and list position as ``file_no``."""
    qualified_paths = list(get_file_sizes(spark, paths))
    files = _no_glob_reader(spark).load(qualified_paths, "binaryFile")
    position = array_position(lit(qualified_paths), col("path"))
    return files.select("path", position.alias("file_no"), _decode_content())


def list_files(spark: SparkSession, *paths: str, name: str = "*") -> DataFrame:
    """Recursively list non-empty files with qualified ``path``, ``length`` and ``modified_at``."""
    reader = _no_glob_reader(spark).options(
        recursiveFileLookup=True, pathGlobFilter=name
    )
    files = reader.load(list(paths), "binaryFile")
    return files.select("path", "length", col("modificationTime").alias("modified_at"))


def read_file_splits(files: DataFrame) -> DataFrame:
    """Read files of any ``length`` in parallel as splits aligned to line boundaries.

    Each split has its ``start`` offset and either binary ``content`` or an ``error``. Splits
    after the first also include the file's first line as ``head``.
    """
    spark = files.sparkSession
    split_size = FILE_BYTES.of(files.sparkSession)
    offsets = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_size))
    splits = files.withColumn("start", explode(offsets))
    repartitioned = splits.repartition(num_shuffle_partitions(spark), "path", "start")
    schema = f"{splits.schema.toDDL()}, head binary, content binary, error string"
    return repartitioned.mapInArrow(partial(read_pieces, split_size), schema)


def read_subfolders(spark: SparkSession, folder: str) -> DataFrame:
    """List each subfolder as ``dir``, including empty ones, with the parent's name as ``root``."""
    root = require_folder(spark, folder)
    root_df = single_row_df(spark).select(
        lit(root.rpartition("/")[2]).alias("root"), lit(root).alias("location")
    )
    return root_df.mapInArrow(list_subfolders, "root string, dir string")


def get_file_sizes(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Return each file's size in bytes, keyed by qualified path."""
    locations = [StoragePath(spark, path) for path in paths]
    for path, location in zip(paths, locations, strict=True):
        if not location.exists() or location.is_folder():
            raise FileNotFoundError(f"no such file: {path}")
    return {location.qualified: location.size() for location in locations}


def require_folder(spark: SparkSession, folder: str) -> str:
    location = StoragePath(spark, folder)
    if not location.is_folder():
        raise FileNotFoundError(f"no such folder: {folder}")
    return location.qualified


def _no_glob_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that treats glob characters in paths, such as ``[`` and ``*``, literally."""
    return spark.read.option("__globPaths__", False)


def _decode_content() -> Column:
    return make_valid_utf8(col("content").cast("string")).alias("content")
