"""Time windows with inclusive bounds, and the range join that matches samples to them."""

import operator
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from loadlens.functions.times import (
    bucket_index,
    format_local_timestamp,
    add_seconds,
    to_half_second,
    to_utc,
    utc_day,
)
from loadlens.operators.lookups import Lookup, estimate_row_bytes
from loadlens.operators.summaries import as_summaries, merge_summaries, summarize
from loadlens.settings import FAN_OUT, TimeConfig, num_shuffle_partitions
from loadlens.storage import materialize_with_metrics

# Each window is indexed at the smallest slot width at which it is at most this many slots long.
_MAX_SLOTS = 256
_SLOT_SECONDS = tuple(300 * _MAX_SLOTS**level for level in range(4))

# Scan bounds are rounded outwards to this many slots (one hour at the smallest width), so the
# number of distinct bounds grows with the time range covered, not with the number of windows.
_SLOTS_PER_SPAN = 12
_MAX_SCAN_SPANS = 16


def trim_periods(periods: DataFrame, time_config: TimeConfig) -> DataFrame:
    """Trim ``start_utc`` and ``end_utc`` by the configured offsets. Short periods become inverted."""
    return periods.withColumns(
        {
            "start_utc": add_seconds(col("start_utc"), time_config.trim_start),
            "end_utc": add_seconds(col("end_utc"), -time_config.trim_end),
        }
    )


def with_local_time_labels(windows: DataFrame, time_config: TimeConfig) -> DataFrame:
    """Add ``start_time`` and ``end_time``: the bounds formatted in local time for reports."""
    return windows.withColumns(
        {
            "start_time": format_local_timestamp(col("start_utc"), time_config.zone),
            "end_time": format_local_timestamp(col("end_utc"), time_config.zone),
        }
    )


def ranges_to_windows(ranges: DataFrame, time_config: TimeConfig) -> DataFrame:
    """Replace wall-clock ``start_local`` and ``end_local`` with trimmed UTC bounds."""
    periods = ranges.withColumns(
        {
            "start_utc": to_utc(col("start_local"), time_config.zone),
            "end_utc": to_utc(col("end_local"), time_config.zone),
        }
    )
    return trim_periods(periods, time_config).drop("start_local", "end_local")


def time_range_filter(samples: DataFrame, start: Column, end: Column) -> Column:
    """Return a predicate for ``ts`` between two literals, pruning ``day`` partitions if present."""
    in_range = col("ts").between(start, end)
    if "day" not in samples.columns:
        return in_range
    return in_range & col("day").between(utc_day(start), utc_day(end))


class WindowIndex:
    """An index for joining samples to windows from ``start_utc`` to ``end_utc``, inclusive.

    Each window is exploded into the time slots it overlaps. This turns the range join into an
    equi-join, and distributes a skewed db across its slots. Slots have several widths, so a window
    spanning years needs no more entries than one spanning hours.

    ``id_col`` names the window ID column. If the windows have a ``db``, each only matches samples
    from that db. ``windows`` is the materialized input DataFrame, including inverted windows.
    """

    def __init__(self, windows: DataFrame, id_col: str):
        start = col("start_utc")
        end = col("end_utc")
        width = col("_width")
        first_slot = bucket_index(start, width)
        last_slot = bucket_index(end, width)
        span_unit = width * _SLOTS_PER_SPAN
        span = array(
            bucket_index(start, span_unit) * span_unit,
            (bucket_index(end, span_unit) + 1) * span_unit,
        )
        with_width, stats = materialize_with_metrics(
            windows.withColumn("_width", when(start <= end, _slot_width(start, end))),
            size=F.sum((last_slot - first_slot + 1) * estimate_row_bytes(windows)),
            widths=collect_set(width),
            spans=collect_set(when(width.isNotNull(), span)),
            count=count(width),
            on_seconds=bool_and(_is_whole_second(start) & _is_whole_second(end)),
        )
        slots = with_width.withColumn("_slot", explode(sequence(first_slot, last_slot)))
        self.identity = id_col
        self.windows = with_width.drop("_width")
        self.slots = Lookup(slots, stats["size"])
        self._widths = sorted(stats["widths"]) or [_SLOT_SECONDS[0]]
        self._spans = _merge_spans(stats["spans"])
        self._on = [name for name in ("db", "_width", "_slot") if name in slots.columns]
        self._fan_out = FAN_OUT.of(windows.sparkSession)
        self._on_seconds = stats["on_seconds"]
        self._may_reduce = stats["count"] > self._fan_out and self._on_seconds

    def near(self, samples: DataFrame) -> DataFrame:
        """Prefilter to a superset of the samples in any window, using literal bounds for pushdown."""
        spans = (
            [timestamp_seconds(lit(bound)) for bound in span] for span in self._spans
        )
        predicates = (time_range_filter(samples, *span) for span in spans)
        return samples.filter(reduce(operator.or_, predicates, lit(False)))

    def inside(self, samples: DataFrame) -> DataFrame:
        """Join each sample to every window that contains it, adding that window's columns.

        If many windows overlap, the samples are repartitioned evenly before the join fans out.
        """
        candidates = self.near(samples)
        widths = self._widths
        if self._is_crowded:
            candidates = candidates.repartition(
                num_shuffle_partitions(samples.sparkSession)
            )
        width = lit(widths[0]) if len(widths) == 1 else explode(lit(widths))
        joined = self.slots.attach(_with_time_slot(candidates, width), self._on)
        return joined.filter(_is_in_window()).drop("_width", "_slot")

    def summaries(self, samples: DataFrame, *keys: str | Column) -> DataFrame:
        """Summarize ``inside(samples)`` by ``keys``, which may only compare ``ts`` to whole seconds."""
        return merge_summaries(self.partial_summaries(samples), *keys)

    def partial_summaries(self, samples: DataFrame) -> DataFrame:
        """Return ``inside(samples)`` as unmerged partial summaries.

        If many windows overlap, or there are too many to broadcast, each series is pre-aggregated
        to two rows per second. The work is then bounded by the window lengths regardless of a
        host's sampling rate, and the samples are still read only once.
        """
        if self.slots.is_small and not self._is_crowded:
            return as_summaries(self.inside(samples))
        series_cols = samples.drop("ts", "value", "received_at").columns
        ts = to_half_second(col("ts")) if self._on_seconds else col("ts")
        pre_aggregated = self.slots.rereadable(
            summarize(self.near(samples), *series_cols, ts.alias("ts"))
        )
        return self.inside(pre_aggregated)

    def outside(self, samples: DataFrame) -> DataFrame:
        """Return the samples that fall outside every window."""
        for width in self._widths:
            with_slot = _with_time_slot(samples, lit(width))
            samples = self.slots.exclude(with_slot, self._on, _is_in_window())
        return samples.drop("_width", "_slot")

    @cached_property
    def _is_crowded(self) -> bool:
        if not self._may_reduce:
            return False
        windows_per_slot = self.slots.frame.groupBy(*self._on).count()
        return not windows_per_slot.filter(col("count") > self._fan_out).isEmpty()


def _is_whole_second(ts: Column) -> Column:
    return unix_micros(ts) % 1_000_000 == 0


def _is_in_window() -> Column:
    return col("ts").between(col("start_utc"), col("end_utc"))


def _with_time_slot(samples: DataFrame, width: Column) -> DataFrame:
    width_seconds = col("_width").cast("long")
    slot_cols = {
        "_width": width_seconds,
        "_slot": bucket_index(col("ts"), width_seconds),
    }
    return samples.withColumn("_width", width).withColumns(slot_cols)


def _slot_width(start: Column, end: Column) -> Column:
    duration = unix_seconds(end) - unix_seconds(start)
    candidate_widths = [
        when(duration <= width * _MAX_SLOTS, width) for width in _SLOT_SECONDS[:-1]
    ]
    return coalesce(*candidate_widths, lit(_SLOT_SECONDS[-1])).cast("long")


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge ``spans`` into at most ``_MAX_SCAN_SPANS`` intervals, excluding the longest gaps."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    if not merged:
        return []
    gaps = [(prev_span[1], next_span[0]) for prev_span, next_span in pairwise(merged)]
    longest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_SPANS - 1]
    )
    starts = [merged[0][0], *(gap[1] for gap in longest_gaps)]
    ends = [*(gap[0] for gap in longest_gaps), merged[-1][1]]
    return list(zip(starts, ends, strict=True))
