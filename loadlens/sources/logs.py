"""Parsers for load test logs, which are shipped line by line and may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, get, min_by, size, split, when

from loadlens.functions.numbers import parse_number
from loadlens.functions.text import csv_fields, trim_blanks
from loadlens.functions.times import parse_local, to_utc

# Zero-based field indexes in a result log line.
STAGE_INDEX = 0
OPERATION_INDEX = 2
OP_COUNT_INDEX = 3
MEAN_RESPONSE_INDEX = 5
OPS_PER_SECOND_INDEX = 13
LAUNCHED_INDEX = 21
COMPLETED_INDEX = 24

# The name suffix that identifies measured stages.
MAIN_STAGE = "main"


def parse_stages(stage_logs: DataFrame, time_zone: str) -> DataFrame:
    """Parse each stage line into a typed row. Headers are skipped; unparseable fields are null."""
    lines = _with_fields(stage_logs.filter(col("line").contains("@")).distinct())
    op_count = _field(OP_COUNT_INDEX)
    return lines.select(
        "run_id",
        "line_no",
        _field(STAGE_INDEX).alias("stage"),
        _field(OPERATION_INDEX).alias("operation"),
        _field(STAGE_INDEX).endswith(MAIN_STAGE).alias("is_main"),
        when(op_count.rlike(r"\A\d{1,18}\z"), op_count.try_cast("bigint")).alias(
            "op_count"
        ),
        parse_number(_field(MEAN_RESPONSE_INDEX)).alias("mean_response_ms"),
        parse_number(_field(OPS_PER_SECOND_INDEX)).alias("ops_per_second"),
        to_utc(_parse_time_field(LAUNCHED_INDEX), time_zone).alias("launched_at"),
        to_utc(_parse_time_field(COMPLETED_INDEX), time_zone).alias("completed_at"),
    )


def parse_main_lines(stage_logs: DataFrame) -> DataFrame:
    """Parse local ``launched`` and ``completed`` times of main stage lines, keeping duplicates."""
    lines = _with_fields(stage_logs.filter(col("line").contains(MAIN_STAGE)))
    return lines.filter(_field(STAGE_INDEX).endswith(MAIN_STAGE)).select(
        "run_id",
        "line_no",
        _parse_time_field(LAUNCHED_INDEX).alias("launched"),
        _parse_time_field(COMPLETED_INDEX).alias("completed"),
    )


def parse_workload_ids(submit_logs: DataFrame) -> DataFrame:
    """Extract each run's ``workload_id``: the last word of its first multiword line with ``ID``."""
    words = split(trim_blanks(col("line")), r"[ \t]+")
    id_lines = submit_logs.filter(col("line").contains("ID") & (size(words) > 1))
    last_word = element_at(words, -1)
    return id_lines.groupBy("run_id").agg(
        min_by(last_word, "line_no").alias("workload_id")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_fields(col("line")))


def _field(index: int) -> Column:
    return get("fields", index)


def _parse_time_field(index: int) -> Column:
    """Parse the timestamp from a ``label @ yyyy-MM-dd HH:mm:ss`` field."""
    return parse_local(trim_blanks(get(split(_field(index), "@"), 1)))
