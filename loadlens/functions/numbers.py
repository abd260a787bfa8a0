"""Helpers for finite numbers and row-wise arithmetic that ignores nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    get,
    lit,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from loadlens.functions.arrays import evaluate_once

_DECIMAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not null, NaN or infinite.

    Spark orders NaN above infinity, so the two bounds checks are sufficient.
    """
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal such as ``-0.5`` or ``1.2e+03``; return null for any other text."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def row_sum(values: Column) -> Column:
    """Return the sum of an array's non-null values, or 0 if there are none."""
    return aggregate(values, lit(0.0), lambda total, x: total + coalesce(x, lit(0.0)))


def row_avg(values: Column) -> Column:
    """Return the mean of an array's non-null values, or null if there are none."""
    return try_divide(row_sum(values), F.size(array_compact(values)))


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the mean of two finite numbers without overflowing."""
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def row_median(values: Column) -> Column:
    """Return the median of a null-free array, averaging the two middle values for even lengths."""

    def median_of_sorted(array: Column) -> Column:
        size = F.size(array)
        return midpoint(
            *(get(array, shiftright(count, 1)) for count in (size - 1, size))
        )

    return evaluate_once(sort_array(values), median_of_sorted)
