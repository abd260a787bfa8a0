"""Helpers for user-configured regular expressions, which may be invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    translate,
    try_reflect,
    when,
)

# A metric line containing this substring is treated as a wildcard.
WILDCARD = r"\w*"

_LITERAL_CHAR = r"[^\\.^$|?*+()\[\]{}]"


def is_wildcard(line: Column) -> Column:
    return line.contains(WILDCARD)


def full_match_regex(pattern: Column) -> Column:
    """Return an ``rlike`` regex anchored at both ends, or null if ``pattern`` is invalid."""
    anchored = concat(lit(r"(?s)\A(?:"), pattern, lit(r")\z"))
    return when(_try_compile(pattern).isNotNull(), _try_compile(anchored))


def partial_match_regex(pattern: Column) -> Column:
    """Return an ``rlike`` regex that can match anywhere, or null if ``pattern`` is invalid."""
    return concat(lit("(?s)"), _try_compile(pattern))


def is_literal_pattern(pattern: Column) -> Column:
    """Check whether ``pattern`` is a literal name or a ``|``-separated list of literal names."""
    return translate(pattern, "|", "").rlike(rf"\A{_LITERAL_CHAR}*+\z")


def literal_prefix(pattern: Column) -> Column:
    """Return a literal prefix, possibly empty, shared by every full match of ``pattern``."""
    prefix = regexp_extract(pattern, rf"\A{_LITERAL_CHAR}*(?![?*{{]|\\Q)", 0)
    return when(pattern.contains("|"), "").otherwise(prefix)


def _try_compile(pattern: Column) -> Column:
    # ``rlike`` fails the job on an invalid pattern, so validate it first with the same engine.
    return try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
