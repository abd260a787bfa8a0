"""Column-level lineage for derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadlens.operators.lineage import resolve_base_weights
from loadlens.sources import config
from loadlens.sources.tables import read_table


def transform_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each valid rule in ``config_files`` back to its source report columns.

    ``weight`` is a column's coefficient in the rule's result when no cell is missing. ``depth``
    is the number of rules in the longest dependency chain between the two.
    """
    rules = config.parse_rules(
        config.rule_files(read_table(spark, data_dir, "config_files"))
    )
    return resolve_base_weights(rules.filter(col("status") == config.OK))
