"""Derive the measured periods and result directories of load test runs from their logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    countDistinct,
    explode,
    format_string,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from loadlens.functions.times import to_utc
from loadlens.operators.lookups import Lookup
from loadlens.operators.ordered import (
    with_running_aggregates,
    with_row_number,
    running_sum,
)
from loadlens.storage import materialize_with_metrics

_BASE_KEYS = ["db", "base_name"]

# Matches names like ``x_2_``, which can collide with the directory of a repeated run of ``x``.
_NUMBERED_NAME_PATTERN = r"(?s)\A(.*)_([1-9]\d{0,17})_\z"


def compute_run_periods(
    runs: DataFrame,
    main_lines: DataFrame,
    timezone: str,
    first_stage_only: bool = False,
) -> DataFrame:
    """Return each run's period, from its first main line's launch to its last one's completion.

    With ``first_stage_only``, both timestamps come from the first main line. ``status`` is
    ``no_main``, ``bad_time`` if either timestamp is unparseable, or ``ok``. An invalid timestamp
    never falls back to another line.
    """
    first_end = min_by("completed", "line_no")
    periods = main_lines.groupBy("run_id").agg(
        countDistinct("line_no").alias("main_lines"),
        F.min("line_no").alias("first_line"),
        min_by("launched", "line_no").alias("start"),
        (first_end if first_stage_only else max_by("completed", "line_no")).alias(
            "end"
        ),
        first_end.alias("first_end"),
    )
    start, end = col("start"), col("end")
    status = (
        when(col("first_line").isNull(), "no_main")
        .when(start.isNull() | end.isNull(), "bad_time")
        .otherwise("ok")
    )
    return runs.join(periods, "run_id", "left").select(
        *runs.columns,
        status.alias("status"),
        coalesce("main_lines", lit(0)).cast("int").alias("main_lines"),
        start.cast("string").alias("start_local"),
        end.cast("string").alias("end_local"),
        col("first_end").cast("string").alias("first_end_local"),
        to_utc(start, timezone).alias("start_utc"),
        to_utc(end, timezone).alias("end_utc"),
    )


def format_period_line() -> Column:
    """Format a run's period as a ``start,end`` line for a time file."""
    return concat_ws(",", "start_local", "end_local")


def base_name(workload: Column) -> Column:
    return replace(workload, lit(".xml"), lit(""))


def assign_result_dirs(runs: DataFrame) -> DataFrame:
    """Name each run's directory after its workload; repeats in a db get ``_1_``, ``_2_``, etc."""
    named = runs.withColumn("base_name", base_name(col("workload")))
    numbered = with_row_number(named, _BASE_KEYS, ["submitted_at", "run_id"], "place")
    return numbered.withColumn("result_dir", _dir_name_for_slot(col("place") - 1)).drop(
        "place"
    )


def assign_unique_result_dirs(runs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign each run, in order, the first free ``result_dir`` of ``BASE``, ``BASE_1_``, etc.

    The candidate names for a ``base_name`` are its *slots*. Slot 2 of ``x`` can only conflict with
    the first run of a workload that is itself named ``x_2_``. All runs are therefore numbered in
    parallel, and only those few conflicts are processed sequentially to find the slots to skip.
    """
    base = col("base_name")
    first_sort_key = F.min(struct(*order_by)).alias("turn")
    first_runs = (
        runs.filter(base.rlike(_NUMBERED_NAME_PATTERN))
        .groupBy(*_BASE_KEYS)
        .agg(first_sort_key)
    )
    parent, slot = (
        regexp_extract(base, _NUMBERED_NAME_PATTERN, group) for group in (1, 2)
    )
    conflicts = first_runs.select(
        "db", parent.alias("base_name"), slot.cast("long").alias("slot"), "turn.*"
    )
    is_run = isnull("slot")
    timeline = runs.unionByName(conflicts, allowMissingColumns=True)
    timeline, metrics = materialize_with_metrics(
        with_running_aggregates(
            timeline, _BASE_KEYS, order_by, {"runs": running_sum(is_run.cast("long"))}
        ),
        depth=F.max(when(~is_run, regexp_count(base, lit(r"_\d+_")) + 1)),
    )
    numbered = timeline.filter(is_run)
    run_slot = col("runs") - 1
    if metrics["depth"]:
        taken_slots = Lookup.of(
            _find_taken_slots(timeline.filter(~is_run), metrics["depth"])
        )
        numbered = taken_slots.attach(numbered, _BASE_KEYS, "left")
        shifted_slot = aggregate(
            "skipped", run_slot, lambda acc, taken: acc + (taken <= acc).cast("long")
        )
        run_slot = coalesce(shifted_slot, run_slot)
    return numbered.select(
        *runs.columns, _dir_name_for_slot(run_slot).alias("result_dir")
    )


def _find_taken_slots(conflicts: DataFrame, depth: int) -> DataFrame:
    """Return the slots of each base name that other workloads have taken.

    A workload whose name is already taken skips its own slot 0. That shifts its runs and can
    cascade, so names with ``depth`` numeric suffixes converge in ``depth`` iterations.
    """

    def claim_slot(taken: Column, conflict: Column) -> Column:
        is_free = conflict["runs"] + size(taken) <= conflict["slot"]
        return when(is_free, array_append(taken, conflict["slot"])).otherwise(taken)

    sorted_conflicts = sort_array(collect_list(struct("slot", "runs"))).alias("rivals")
    claims = conflicts.groupBy(*_BASE_KEYS).agg(sorted_conflicts)
    empty_slots = array().cast("array<long>")
    taken_slots = claims.withColumn(
        "skipped", aggregate("rivals", empty_slots, claim_slot)
    )
    for _ in range(depth):
        failed_claims = taken_slots.withColumn(
            "slot", explode(array_except("rivals.slot", "skipped"))
        )
        slot_zero = array(lit(0).cast("long")).alias("lost")
        displaced = failed_claims.select(
            "db", _dir_name_for_slot(col("slot")).alias("base_name"), slot_zero
        )
        skipped = coalesce(
            aggregate("rivals", coalesce("lost", empty_slots), claim_slot), "lost"
        )
        taken_slots = claims.join(displaced, _BASE_KEYS, "full").withColumn(
            "skipped", skipped
        )
    return taken_slots.select(*_BASE_KEYS, "skipped")


def _dir_name_for_slot(slot: Column) -> Column:
    return concat_ws("", "base_name", when(slot > 0, format_string("_%d_", slot)))
