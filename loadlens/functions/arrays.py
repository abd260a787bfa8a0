"""Helpers for array columns and conditional column selection."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    collect_list,
    sort_array,
    struct,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested lambdas reference it."""
    return transform(F.array(value), func)[0]


def select_by_name(name: Column, options: Mapping[str, Column]) -> Column:
    """Return the option whose key equals ``name``, or null. Other options are not evaluated."""
    return coalesce(*(when(name == key, option) for key, option in options.items()))


def index_of(array: Column, item: Column | str) -> Column:
    """Return the zero-based index of the first match, or -1 (for which ``F.get`` returns null)."""
    return (array_position(array, item) - 1).cast("int")


def collect_in_order(item: Column, order_by: Sequence[str | Column]) -> Column:
    """Collect a group of bounded size into an array sorted by ``order_by``, preserving nulls."""
    return sort_array(collect_list(struct(*order_by, item.alias("item"))))["item"]
