"""Timestamp parsing, formatting, time zone conversion and epoch-aligned bucketing."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    date_from_unix_date,
    day,
    expr,
    extract,
    floor,
    from_json,
    from_utc_timestamp,
    hour,
    lit,
    make_timestamp_ltz,
    minute,
    month,
    sequence,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    translate,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from loadlens.settings import BUCKET_SECONDS, TICK_SECONDS

DAY_SECONDS = 86_400

_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(epoch_micros(dt)))


def parse_local(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; return null for anything else."""
    return when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_utc(text: Column) -> Column:
    """Parse strict ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; return null for anything else."""
    # Casting with the "Z" suffix would trigger a time zone lookup for every row.
    ts_ntz = substring(text, 1, 19).try_cast("timestamp_ntz")
    epoch_seconds = (ts_ntz - expr(_EPOCH_NTZ_SQL)).cast("long")
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), timestamp_seconds(epoch_seconds))


def to_utc(local_ts: Column, zone: str) -> Column:
    """Convert a local timestamp in ``zone`` to UTC.

    Ambiguous or nonexistent times, as at DST transitions, use the offset before the transition.
    """
    date_parts = (year(local_ts), month(local_ts), day(local_ts))
    time_parts = (hour(local_ts), minute(local_ts), extract(lit("SECOND"), local_ts))
    return make_timestamp_ltz(*date_parts, *time_parts, lit(zone))


def format_local_timestamp(ts: Column, zone: str) -> Column:
    """Format ``ts`` in ``zone`` as ``yyyy-MM-dd HH:mm:ss``."""
    seconds = unix_seconds(from_utc_timestamp(ts, zone))
    return (expr(_EPOCH_NTZ_SQL) + seconds * expr("INTERVAL '1' SECOND")).cast("string")


def format_local_timestamps(timestamps: Column, zone: str) -> Column:
    """Format each timestamp in an array like ``format_local_timestamp``.

    Uses the JSON writer, which is four times as fast as a lambda.
    """
    as_json = to_json(
        timestamps, {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": zone}
    )
    return from_json(as_json, "array<string>")


def format_filename_timestamp(ts: Column, zone: str) -> Column:
    """Format ``ts`` in ``zone`` as ``yyyyMMdd_HHmmss`` for file names."""
    return translate(format_local_timestamp(ts, zone), " -:", "_")


def format_utc_timestamp(ts: Column) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return concat(translate(format_local_timestamp(ts, "UTC"), " ", "T"), lit("Z"))


def add_seconds(ts: Column, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to ``ts``."""
    return timestamp_micros(unix_micros(ts) + seconds * 1_000_000)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end`` with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def bucket_index(ts: Column, seconds: int | Column = BUCKET_SECONDS) -> Column:
    """Return the index of the bucket containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / seconds)


def bucket_start(ts: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Return the start of the epoch-aligned bucket containing ``ts``."""
    return timestamp_seconds(bucket_index(ts, seconds) * seconds)


def to_half_second(ts: Column) -> Column:
    """Normalize any nonzero fractional second to .5, preserving comparisons with whole seconds."""
    floored = timestamp_seconds(unix_seconds(ts))
    return when(ts == floored, ts).otherwise(
        timestamp_micros(unix_micros(floored) + 500_000)
    )


def utc_day(ts: Column) -> Column:
    return date_from_unix_date(bucket_index(ts, DAY_SECONDS).cast("int"))


def minute_ticks(start_ts: Column, end_ts: Column) -> Column:
    """Return timestamps at one-minute intervals from ``start_ts``, always ending with ``end_ts``.

    Both bounds must be whole seconds.
    """
    start = unix_seconds(start_ts)
    end = unix_seconds(end_ts)
    ticks = array_remove(sequence(start, end, lit(TICK_SECONDS)), end)
    return concat(ticks, array(end)).cast("array<timestamp_ltz>")
