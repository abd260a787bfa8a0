"""Parse and format lines and CSV fields in hand-edited or generated text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    zip_with,
)

# Match a comma and one CSV field: an optional quoted part, then any text up to the next comma.
_FIELD = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def split_lines(content: Column) -> Column:
    """Split text on LF or CRLF, preserving empty lines."""
    return split(content, r"\r?\n")


def is_config_line(line: Column) -> Column:
    """Check that a trimmed line is neither empty nor a ``#`` comment."""
    return (line != "") & ~line.startswith("#")


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into any number of unquoted fields. An empty line yields an empty array."""
    prefixed_line = concat(lit(","), line)
    parsed_fields = zip_with(
        regexp_extract_all(prefixed_line, lit(_FIELD), 1),
        regexp_extract_all(prefixed_line, lit(_FIELD), 2),
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    return (
        when(line == "", empty_string_array())
        .when(line.contains('"'), parsed_fields)
        .otherwise(split(line, ","))
    )


def csv_cell(value: Column) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty field."""
    text = coalesce(value.cast("string"), lit(""))
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)


def csv_line(cells: Column) -> Column:
    """Format an array of values as a CSV line."""
    return array_join(transform(cells, csv_cell), ",")


def empty_string_array() -> Column:
    """An empty ``array<string>``."""
    return array().cast("array<string>")
