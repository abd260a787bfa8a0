"""Row-wise rules: derive sums and averages of report columns, then drop their inputs.

Rules run in order, so one may use an earlier one's result. Missing cells are skipped, and an
input that is listed twice counts twice. ``apply_rules`` works on one report of any size, and
``apply_rule_sets`` on any number of files, each with its own header.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    isnull,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
)

from loadlens.functions.arrays import (
    select_by_name,
    collect_in_order,
    index_of,
    evaluate_once,
)
from loadlens.functions.numbers import finite_or_null, parse_number, row_avg, row_sum
from loadlens.functions.text import csv_line
from loadlens.operators.lookups import cross_join_settings

RULE_OPS = {"sum": row_sum, "avg": row_avg}


class InvalidRuleError(ValueError):
    """Raised when a rule has an unknown op or references a column that does not exist yet."""


class Rule(NamedTuple):
    op: str
    name: str
    inputs: Sequence[str]

    @property
    def column(self) -> str:
        return f"{self.op}.{self.name}"


def apply_rules(report: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply rules to a wide DataFrame, raising ``InvalidRuleError`` if a rule is invalid."""
    # Report column names can contain dots or differ only by case, so use safe aliases internally.
    aliases = {name: f"c{index}" for index, name in enumerate(report.columns)}
    df = report.toDF(*aliases.values())
    string_cols = {alias for alias, dtype in df.dtypes if dtype == "string"}

    def to_number(alias: str) -> Column:
        cell = col(alias)
        return (
            parse_number(cell)
            if alias in string_cols
            else finite_or_null(cell.cast("double"))
        )

    for index, rule in enumerate(rules):
        if rule.op not in RULE_OPS:
            raise InvalidRuleError(f"unknown op: {rule.op}")
        if missing := [name for name in rule.inputs if name not in aliases]:
            raise InvalidRuleError(f"missing input: {', '.join(missing)}")
        inputs = array(*(to_number(aliases[name]) for name in rule.inputs)).cast(
            "array<double>"
        )
        aliases[rule.column] = f"r{index}"
        df = df.withColumn(aliases[rule.column], RULE_OPS[rule.op](inputs))
    consumed = {name for rule in rules for name in rule.inputs}
    output_cols = (
        col(alias).alias(name)
        for name, alias in aliases.items()
        if name not in consumed
    )
    return df.select(*output_cols)


def collect_rule_sets(
    rules: DataFrame, order_by: str, *extra_aggregates: Column
) -> DataFrame:
    """Collect the ordered ``rules`` (``op``, ``new_column``, ``inputs``) of each ``spec_dir``."""
    ordered_rules = collect_in_order(struct("op", "new_column", "inputs"), [order_by])
    return rules.groupBy("spec_dir").agg(
        ordered_rules.alias("rules"), *extra_aggregates
    )


def bind_rule_sets(df: DataFrame) -> DataFrame:
    """Resolve the column names in ``rules`` against ``header``, once per header, not per line.

    Adds the output column ``names``, a ``binding``, and any validation error as ``refusal``.
    A line's values are indexed by slot: first its cells, then one result per rule. The binding
    lists each rule's input slots and the slots to output.
    """
    header = col("header")
    rules = col("rules")
    header_size = size("header")
    derived_names = rules["new_column"]

    def resolve_slot(name: Column, num_applied: Column) -> Column:
        reverse_index = index_of(reverse(F.slice(derived_names, 1, num_applied)), name)
        return when(
            reverse_index >= 0, header_size + num_applied - 1 - reverse_index
        ).otherwise(index_of(header, name))

    def bind_rule(rule: Column, index: Column) -> Column:
        slots = transform(rule["inputs"], lambda name: resolve_slot(name, index))
        return struct(rule["op"].alias("op"), slots.alias("slots"))

    output_names = array_except(concat(header, derived_names), flatten(rules["inputs"]))
    output_slots = transform("names", lambda name: resolve_slot(name, size(rules)))
    binding = struct(
        transform(rules, bind_rule).alias("steps"), output_slots.alias("kept")
    )
    validated = df.withColumns(
        {"refusal": _validation_error(header, rules), "names": output_names}
    )
    return validated.withColumn("binding", binding)


def compute_output_values(numbers: Column, binding: Column) -> Column:
    """Evaluate the bound rules for one line and return its output column values."""
    return _evaluate_steps(
        numbers, binding, lambda values: _select_output_slots(values, binding)
    )


def apply_rule_sets(files: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Apply every rule set to every file or file chunk, given its ``header`` and parsed ``lines``.

    Returns the output column ``names`` and, per line, its ``line_no``, output ``values`` and new
    CSV ``text``. If a rule set is invalid for a file, ``refusal`` holds the error instead.
    """

    def with_numbers(line: Column) -> Column:
        cells = transform("header", lambda _, index: get(line["fields"], index))
        return line.withField("numbers", transform(cells, parse_number))

    def transform_lines(binding: Column) -> Column:
        return transform("lines", lambda line: _transform_line(line, binding))

    joined = cross_join_settings(
        files.withColumn("lines", transform("lines", with_numbers)), rule_sets
    )
    lines = when(isnull("refusal"), evaluate_once(col("binding"), transform_lines))
    return (
        bind_rule_sets(joined)
        .withColumn("lines", lines)
        .drop("header", "rules", "binding")
    )


def _evaluate_steps(
    numbers: Column, binding: Column, finish: Callable[[Column], Column]
) -> Column:
    def apply_step(values: Column, step: Column) -> Column:
        def apply_op(inputs: Column) -> Column:
            return select_by_name(
                step["op"], {op: compute(inputs) for op, compute in RULE_OPS.items()}
            )

        inputs = transform(step["slots"], lambda slot: get(values, slot))
        return concat(values, array(evaluate_once(inputs, apply_op)))

    return aggregate(binding["steps"], numbers, apply_step, finish)


def _select_output_slots(values: Column, binding: Column) -> Column:
    return transform(binding["kept"], lambda slot: get(values, slot))


def _transform_line(line: Column, binding: Column) -> Column:
    def build_output_line(values: Column) -> Column:
        def format_cell(slot: Column) -> Column:
            is_original = slot < size(line["numbers"])
            derived = get(values, slot).cast("string")
            return when(is_original, get(line["fields"], slot)).otherwise(derived)

        return struct(
            line["line_no"].alias("line_no"),
            _select_output_slots(values, binding).alias("values"),
            csv_line(transform(binding["kept"], format_cell)).alias("text"),
        )

    return _evaluate_steps(line["numbers"], binding, build_output_line)


def _validation_error(header: Column, rules: Column) -> Column:
    def find_missing_inputs(rule: Column, index: Column) -> Column:
        available_names = concat(header, F.slice(rules["new_column"], 1, index))
        return array_except(rule["inputs"], available_names)

    def format_error(prefix: str, names: Column) -> Column:
        return when(
            size(names) > 0, concat(lit(prefix), array_join(names, ", ", "null"))
        )

    unknown_ops = array_except(rules["op"], lit(list(RULE_OPS)))
    missing_inputs = array_distinct(flatten(transform(rules, find_missing_inputs)))
    return coalesce(
        format_error("unknown op: ", unknown_ops),
        format_error("missing input: ", missing_inputs),
    )
