"""Jobs that parse the hand-edited files in ``config_files`` into validated tables.

Each job returns every line or file with its validation status, writes valid records in
order, and writes rejected records to a separate table with their original text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.operators.ordered import with_row_number
from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.tables import write_sorted, write_table
from loadlens.sources import config
from loadlens.sources.tables import read_table
from loadlens.storage import materialize, resolve_output_folder


def load_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every desk's host configuration. Writes ``targets`` and ``rejected_targets``."""
    out = resolve_output_folder(spark, out_dir, "load_targets")
    lines = config.parse_targets(
        config.filter_host_files(read_table(spark, data_dir, "config_files"))
    )
    fields = ["status", "endpoint", "db", "host_pattern", "host_alias"]
    return _publish_lines(lines, out, "targets", ["desk", "line_no"], fields)


def load_time_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Parse the time files into trimmed UTC windows. Writes ``ranges`` and ``rejected_ranges``.

    A range too short to trim is flagged ``inverted`` but remains valid and yields empty cells.
    """
    out = resolve_output_folder(spark, out_dir, "load_time_ranges")
    files = config.filter_time_files(read_table(spark, data_dir, "config_files"))
    lines = config.parse_time_ranges(files, clock)
    fields = [
        "desk",
        "status",
        "start_utc",
        "end_utc",
        "start_time",
        "end_time",
        "inverted",
    ]
    return _publish_lines(lines, out, "ranges", ["path", "line_no"], fields)


def load_metric_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the metric lists. Writes deduplicated ``metrics``, and ``unknown_aggregates``."""
    out = resolve_output_folder(spark, out_dir, "load_metric_lists")
    files = config.filter_metric_files(read_table(spark, data_dir, "config_files"))
    fields = [
        "agg",
        "measurement",
        "column_name",
        "is_pattern",
        "is_repeat",
        "known_agg",
    ]
    lines = materialize(
        config.parse_metric_lists(files).select("path", "line_no", "desk", *fields)
    )
    deduplicated = lines.filter(~col("is_repeat")).drop("is_repeat")
    write_sorted(deduplicated, f"{out}/metrics", "path", "line_no")
    unknown_aggs = config.with_list_aggregate(files).filter(~col("known_agg"))
    write_table(unknown_aggs.select("path", "agg"), f"{out}/unknown_aggregates")
    return lines


def load_transform_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the rule files, which apply in name order. Writes ``rules`` and ``rejected_rules``."""
    out = resolve_output_folder(spark, out_dir, "load_transform_specs")
    files = config.rule_files(read_table(spark, data_dir, "config_files"))
    parsed = materialize(
        config.parse_rules(with_row_number(files, ["spec_dir"], ["path"], "position"))
    )
    is_valid = col("status") == config.OK
    position = col("position").cast("int")
    rules = parsed.select(
        "path", "spec_dir", position, "status", "op", "new_column", "inputs"
    )
    write_sorted(
        rules.filter(is_valid).drop("status"), f"{out}/rules", "spec_dir", "position"
    )
    write_table(
        parsed.filter(~is_valid).select("path", "status", "content"),
        f"{out}/rejected_rules",
    )
    return rules


def _publish_lines(
    parsed: DataFrame,
    out: str,
    name: str,
    sort_keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    materialized = materialize(parsed)
    is_valid = col("status") == config.OK
    lines = materialized.select(*sort_keys, *fields)
    write_sorted(lines.filter(is_valid).drop("status"), f"{out}/{name}", *sort_keys)
    rejected = materialized.filter(~is_valid).select(
        "path", "line_no", "status", "line"
    )
    write_table(rejected, f"{out}/rejected_{name}")
    return lines
