"""Trace the lineage of derived columns through chains of rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size, when

from loadlens.operators.ordered import with_running_aggregates, running_max
from loadlens.storage import materialize, materialize_with_metrics


def resolve_base_weights(rules: DataFrame) -> DataFrame:
    """Express every rule as a weighted sum of base columns, with the longest chain's ``depth``.

    Rules in a ``spec_dir`` apply in ``path`` order. Each pass replaces references to other rules
    with those rules' current terms, doubling the resolved depth: a chain of n rules takes
    log n passes.
    """
    terms = _direct_terms(materialize(rules))
    is_resolved = col("source").isNull()
    while True:
        terms, metrics = materialize_with_metrics(terms, unresolved=count("source"))
        if not metrics["unresolved"]:
            return terms.drop("source")
        unresolved = terms.filter(~is_resolved).select(
            col("path").alias("user"),
            col("source").alias("path"),
            col("weight").alias("factor"),
            col("depth").alias("steps"),
        )
        substituted = unresolved.join(terms, "path").select(
            col("user").alias("path"),
            "source",
            "base_column",
            (col("factor") * col("weight")).alias("weight"),
            (col("steps") + col("depth")).alias("depth"),
        )
        terms = (
            substituted.unionByName(terms.filter(is_resolved))
            .groupBy("path", "source", "base_column")
            .agg(F.sum("weight").alias("weight"), F.max("depth").alias("depth"))
        )


def _direct_terms(rules: DataFrame) -> DataFrame:
    """Resolve each rule input to the ``source`` rule that last wrote it, or a ``base_column``."""
    input_weight = when(col("op") == "avg", 1 / size("inputs")).otherwise(1.0)
    inputs = (
        rules.select(
            "spec_dir",
            "path",
            input_weight.alias("share"),
            explode("inputs").alias("name"),
        )
        .groupBy("spec_dir", "name", "path")
        .agg(F.sum("share").alias("weight"), lit(False).alias("makes"))
    )
    is_output = col("makes")
    outputs = rules.select(
        "spec_dir", col("new_column").alias("name"), "path", lit(True).alias("makes")
    )
    events = inputs.unionByName(outputs, allowMissingColumns=True)
    latest_producer = {"source": running_max(when(is_output, col("path")))}
    traced = with_running_aggregates(
        events, ["spec_dir", "name"], ["path", "makes"], latest_producer
    ).filter(~is_output)
    base_column = when(col("source").isNull(), col("name")).alias("base_column")
    return traced.select("path", "source", base_column, "weight", lit(1).alias("depth"))
