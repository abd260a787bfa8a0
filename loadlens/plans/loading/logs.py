"""Parse load-test result logs into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.settings import DEFAULT_TIME_CONFIG, TimeConfig
from loadlens.sinks.tables import write_table
from loadlens.sources.logs import parse_stages
from loadlens.sources.tables import read_table
from loadlens.storage import resolve_output_folder


def load_stage_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Parse the positional result logs into one deduplicated row per stage line.

    Writes ``stages``, and ``unreadable_times`` for main lines missing a launch or completion time.
    """
    out = resolve_output_folder(spark, out_dir, "load_stage_logs")
    parsed = parse_stages(read_table(spark, data_dir, "stage_logs"), clock.zone)
    stages = write_table(parsed, f"{out}/stages")
    is_missing_time = col("launched_at").isNull() | col("completed_at").isNull()
    write_table(
        stages.filter(col("is_main") & is_missing_time), f"{out}/unreadable_times"
    )
    return stages
