"""Apply each desk's transform rules to the report built from its settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    isnull,
    map_from_arrays,
    substring_index,
    when,
)

from loadlens.operators.lookups import Lookup
from loadlens.operators.rules import (
    bind_rule_sets,
    compute_output_values,
    collect_rule_sets,
)
from loadlens.operators.summaries import SUMMARY_AGGS
from loadlens.plans.reports.desks import (
    ROW_ORDER,
    Desks,
    desk_output_path,
    read_desk_files,
)
from loadlens.settings import DEFAULT_TIME_CONFIG, REPORT_FILE, TimeConfig
from loadlens.sinks.files import write_text_files
from loadlens.sinks.reports import LABELS, data_line, header_line
from loadlens.sinks.tables import write_table
from loadlens.sources import config
from loadlens.sources.tables import read_samples, read_table
from loadlens.storage import materialize, resolve_output_folder


def transform_desk_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    desks_dir: str | None = None,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Build every desk's report and apply each of its rule sets (one per rule folder).

    Rules are read from ``desks_dir``, or from ``config_files`` with ``rule_files`` overriding
    matching paths. Each rule set writes ``all_hosts_output-FOLDER.csv`` next to the report, with
    the passthrough columns followed by the derived ones. A rule set with an invalid rule or a
    missing input is listed in ``refused_rules`` instead.
    """
    out = resolve_output_folder(spark, out_dir, "transform_desk_reports")
    files = rule_files = read_desk_files(spark, data_dir, desks_dir)
    if desks_dir is None:
        overrides = read_table(spark, data_dir, "rule_files")
        rule_files = files.join(overrides, "path", "left_anti").union(overrides)
    desks = Desks.load(files, out, clock, SUMMARY_AGGS)
    report = desks.report_on(read_samples(spark, data_dir), out, SUMMARY_AGGS)

    rule_sets = materialize(_bind_desk_rule_sets(rule_files, report.heads))
    rejected = rule_sets.dropna(subset="refusal").select(
        "spec_dir", col("refusal").alias("reason")
    )
    write_table(rejected, f"{out}/refused_rules")
    valid_rule_sets = rule_sets.filter(isnull("refusal")).select(
        "desk", "spec_dir", "names", "binding"
    )
    joined = Lookup.of(valid_rule_sets).attach(report.lines, ["desk"])
    rows = joined.withColumn(
        "values", compute_output_values(col("values"), col("binding"))
    )

    path_template = REPORT_FILE.removesuffix(".csv") + "-%s.csv"
    path = desk_output_path(
        format_string(path_template, substring_index("spec_dir", "/", -1))
    ).alias("path")
    headers = valid_rule_sets.select(path, header_line(col("names")))
    body = rows.select(path, data_line(col("values")), *ROW_ORDER)
    write_text_files(out, headers, body, ROW_ORDER)
    cells = explode(map_from_arrays("names", "values")).alias("column_name", "value")
    return rows.select("*", cells).select(
        "spec_dir", *ROW_ORDER, "column_name", *LABELS, "value"
    )


def _bind_desk_rule_sets(files: DataFrame, report_headers: DataFrame) -> DataFrame:
    rules = config.parse_rules(config.rule_files(files))
    parse_error = when(col("status") != config.OK, concat_ws(": ", "status", "path"))
    rule_sets = collect_rule_sets(rules, "path", F.min(parse_error).alias("flaw"))
    headers = report_headers.select("desk", col("columns.column_name").alias("header"))
    desk = substring_index("spec_dir", "/", 1)
    joined = rule_sets.withColumn("desk", desk).join(headers, "desk", "left")
    no_report_error = when(isnull("header"), "the desk has no report")
    return bind_rule_sets(joined).withColumn(
        "refusal", coalesce("flaw", no_report_error, "refusal")
    )
