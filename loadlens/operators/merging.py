"""Concatenate reports from multiple runs, with run attributes as the leading columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    get,
    lit,
    map_keys,
    map_values,
    min_by,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loadlens.functions.arrays import collect_in_order, index_of, evaluate_once
from loadlens.functions.text import empty_string_array
from loadlens.operators.lookups import Lookup


def merged_column_names() -> Column:
    """Return a report's attribute keys followed by its header names."""
    return concat(map_keys("attributes"), "header")


def merged_cells() -> Column:
    """Return a line's attribute values followed by its fields."""
    return concat(map_values("attributes"), "fields")


def get_root_headers(reports: DataFrame) -> DataFrame:
    """Return each root's ``root_header``: the columns of its first non-empty report by directory."""
    first_header = min_by(merged_column_names(), struct("dir", "path")).alias(
        "root_header"
    )
    return reports.filter(col("content") != "").groupBy("root").agg(first_header)


def header_differences() -> list[Column]:
    """Compare a report's columns to ``root_header``, returning status, missing and extra names."""
    actual = merged_column_names()
    expected = col("root_header")
    is_empty = col("content") == ""
    status = (
        when(is_empty, "empty")
        .when(actual == expected, "same")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("different")
    )

    def sorted_difference(left: Column, right: Column) -> Column:
        return when(is_empty, empty_string_array()).otherwise(
            sort_array(array_except(left, right))
        )

    return [
        status.alias("status"),
        sorted_difference(expected, actual).alias("missing_names"),
        sorted_difference(actual, expected).alias("extra_names"),
    ]


def get_root_columns(reports: DataFrame) -> DataFrame:
    """Return each root's ``columns``: distinct attribute keys, then distinct header names."""
    exploded = reports.select(
        "root",
        size("attributes").alias("keys"),
        posexplode(merged_column_names()).alias("place", "name"),
    )
    position = col("place")
    num_attributes = col("keys")
    distinct_columns = exploded.groupBy(
        "root", (position < num_attributes).alias("is_attribute"), "name"
    ).agg(
        F.min(
            when(position < num_attributes, position).otherwise(
                position - num_attributes
            )
        ).alias("place")
    )
    order_by = [~col("is_attribute"), "place"]
    columns = collect_in_order(struct("is_attribute", "name"), order_by)
    return distinct_columns.groupBy("root").agg(columns.alias("columns"))


def with_column_positions(reports: DataFrame, root_columns: Lookup) -> DataFrame:
    """Add the root's ``columns`` and their positions in each report (``places``)."""

    def find_position(column: Column) -> Column:
        field_index = nullif(index_of(col("header"), column["name"]), lit(-1))
        attribute_index = index_of(map_keys("attributes"), column["name"])
        return when(column["is_attribute"], attribute_index).otherwise(
            field_index + size("attributes")
        )

    return root_columns.attach(reports, ["root"]).withColumn(
        "places", transform("columns", find_position)
    )


def aligned_cells() -> Column:
    """Align a line's cells to the root's columns, with null where the report or line lacks one."""
    return evaluate_once(
        merged_cells(),
        lambda cells: transform("places", lambda index: get(cells, index)),
    )
