"""Apply row-wise transformation rules to stored report files."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    raise_error,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
)

from loadlens.functions.arrays import index_of
from loadlens.functions.names import derived_column, path_segment
from loadlens.functions.numbers import parse_number, row_avg, row_sum
from loadlens.functions.text import csv_line
from loadlens.operators import merging
from loadlens.operators.lookups import Lookup
from loadlens.operators.rules import apply_rule_sets, collect_rule_sets
from loadlens.plans.results.merge import root_output_path, write_merged
from loadlens.session import run_concurrently
from loadlens.settings import WORKLOAD_PARAMETERS, REPORT_FILE, REPORT_LABELS
from loadlens.sinks.files import write_text_files, write_whole_files
from loadlens.sinks.tables import write_table
from loadlens.sources.config import parse_rules
from loadlens.sources.files import (
    get_file_sizes,
    read_file_splits,
    read_files_recursive,
)
from loadlens.sources.results import (
    explode_data_lines,
    data_lines_array,
    get_run_reports,
    with_header,
)
from loadlens.sources.tables import read_documents, read_table
from loadlens.storage import materialize, resolve_output_folder

CPU_PEAKS = ("max_node.cpu.usr", "max_node.cpu.sys")


def transform_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply every rule set in ``transform_specs`` to every report in ``result_files``.

    Returns one row per file, rule set, line and remaining metric column. Writes each result under
    ``reports`` as ``all_hosts_output-SPEC_DIR.csv``: unchanged columns keep their order and
    text, and derived columns are appended. A rule set with an unknown op or a missing input
    column is skipped for that file and listed in ``refused_rules``.
    """
    files = read_documents(spark, data_dir, "result_files")
    reports = files.filter(col("path").endswith(f"/{REPORT_FILE}")).select(
        "path", "content"
    )
    specs = read_table(spark, data_dir, "transform_specs")
    rules = specs.withColumn("new_column", derived_column(col("op"), col("new_name")))
    output_folder = resolve_output_folder(spark, out_dir, "transform_reports")
    results = _transform_reports(reports, collect_rule_sets(rules, "spec_id"))
    # Keep each result in a single row from parsing to writing to avoid a shuffle.
    text = concat_ws("\n", csv_line(col("names")), "lines.text").alias("line")
    files = results.filter(isnull("refusal")).select(_result_path(col("path")), text)
    run_concurrently(
        spark,
        lambda: write_whole_files(f"{output_folder}/reports", files),
        lambda: write_table(_get_rejections(results), f"{output_folder}/refused_rules"),
    )

    lines = results.select("path", "spec_dir", "names", inline("lines"))
    cells = lines.select("*", posexplode("names").alias("place", "column_name"))
    value = get("values", col("place")).alias("value")
    metrics = cells.filter(~col("column_name").isin(*REPORT_LABELS))
    return metrics.select("path", "spec_dir", "line_no", "column_name", value)


def transform_files(
    spark: SparkSession,
    reports: Sequence[str],
    rules_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the rule files ``t*.txt`` in ``rules_dir``, in name order, to CSV files on disk.

    Each result is written next to its report as ``STEM-RULES_DIR.csv``. If set, ``out_dir``
    replaces the reports' deepest common parent directory. Large reports are split across
    tasks, which does not affect the result.

    Returns the ``path``, ``spec_dir`` and ``reason`` of reports the rules cannot be applied to.
    """
    rule_set = _read_rule_set(spark, rules_dir)
    sizes = get_file_sizes(spark, reports)
    base_dir = posixpath.commonprefix(list(sizes)).rpartition("/")[0] + "/"
    splits = read_file_splits(
        spark.createDataFrame(list(sizes.items()), "path string, length long")
    )
    text = make_valid_utf8(concat("head", "content").cast("string"))
    content = coalesce(text, raise_error(col("error"))).alias("content")
    results = _transform_reports(splits.select("path", "start", content), rule_set)

    valid_results = results.filter(isnull("refusal"))
    is_first_split = col("start") == 0
    file_path = _result_path(substr("path", lit(len(base_dir) + 1)))
    header_lines = valid_results.filter(is_first_split).select(
        file_path, csv_line(col("names")).alias("line")
    )
    lines = valid_results.select(file_path, "start", inline("lines")).withColumnRenamed(
        "text", "line"
    )
    write_text_files(out_dir or base_dir, header_lines, lines, ["start", "line_no"])
    return _get_rejections(results.filter(is_first_split))


def transform_and_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the sum and average of the CPU peaks in every run's report, and merge the runs.

    Writes ``roots/ROOT/all_hosts_output-cpu-merge.csv``, aligned by name, with the two derived
    columns replacing their inputs. Reports that lack an input are listed in ``missing_inputs``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "transform_and_merge")
    reports = get_run_reports(read_documents(spark, data_dir, "result_files"))
    header = col("header")
    input_columns = lit(list(CPU_PEAKS))
    missing_columns = array_except(input_columns, header)
    invalid_reports = reports.filter(size(missing_columns) > 0).select(
        "path", missing_columns.alias("missing")
    )
    write_table(invalid_reports, f"{output_folder}/missing_inputs")

    valid_reports = reports.filter(size(missing_columns) == 0)
    without_inputs = valid_reports.withColumn(
        "header", array_except(header, input_columns)
    )
    columns = Lookup.of(merging.get_root_columns(without_inputs))
    peaks = array(*(parse_number(_field(name)) for name in CPU_PEAKS))
    lines = (
        explode_data_lines(merging.with_column_positions(valid_reports, columns))
        .withColumn("peaks", peaks)
        .withColumn("sum_cpu_peak", row_sum(col("peaks")))
        .withColumn("avg_cpu_peak", row_avg(col("peaks")))
    )
    output_header = concat("columns.name", lit(["sum.cpu.peak", "avg.cpu.peak"]))
    derived_cells = array("sum_cpu_peak", "avg_cpu_peak").cast("array<string>")
    write_merged(
        output_folder,
        root_output_path("all_hosts_output-cpu-merge.csv"),
        columns.frame.withColumn("header", output_header),
        lines.withColumn("cells", concat(merging.aligned_cells(), derived_cells)),
    )
    return lines.select(
        "path",
        "line_no",
        *(col("attributes")[key].alias(key) for key in WORKLOAD_PARAMETERS),
        _field(REPORT_LABELS[0]).alias("host_alias"),
        "sum_cpu_peak",
        "avg_cpu_peak",
    )


def _field(name: str) -> Column:
    return get("fields", index_of(col("header"), name))


def _read_rule_set(spark: SparkSession, rules_dir: str) -> DataFrame:
    rule_files = read_files_recursive(spark, rules_dir, "t*.txt").filter(
        size(split("path", "/")) == 2
    )
    rules = parse_rules(
        rule_files.withColumn("spec_dir", substring_index("path", "/", 1))
    )
    if rules.isEmpty():
        raise FileNotFoundError(f"no rule files t*.txt in {rules_dir}")
    return materialize(collect_rule_sets(rules, "path"))


def _transform_reports(files: DataFrame, rule_sets: DataFrame) -> DataFrame:
    parsed = with_header(files).withColumn("lines", data_lines_array()).drop("content")
    return materialize(apply_rule_sets(parsed, rule_sets))


def _result_path(report_path: Column) -> Column:
    stem = regexp_replace(report_path, r"\.[^./]*\z", "")
    return concat(stem, lit("-"), path_segment(col("spec_dir")), lit(".csv")).alias(
        "path"
    )


def _get_rejections(results: DataFrame) -> DataFrame:
    rejected = results.dropna(subset="refusal")
    return rejected.select("path", "spec_dir", col("refusal").alias("reason"))
