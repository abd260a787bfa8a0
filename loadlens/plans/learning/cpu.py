"""Predict a load test's CPU usage from its workload name before it runs."""

from itertools import combinations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    log2,
    lower,
    regexp_extract,
)

from loadlens.functions.names import folder_attributes
from loadlens.operators.runs import base_name
from loadlens.operators.summaries import mean_value
from loadlens.plans.inputs import read_measured_runs, build_run_windows
from loadlens.settings import (
    CPU_USER,
    DEFAULT_TIME_CONFIG,
    WORKLOAD_PARAMETERS,
    TimeConfig,
)
from loadlens.sources.tables import read_samples
from loadlens.storage import materialize, resolve_output_folder

MODEL_FOLDER = "cpu_model"

_HOLDOUT_MODULUS = 5
_NUM_HASH_FEATURES = 512
_RIDGE_REG_PARAM = 0.05


def learn_cpu_from_workload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clock: TimeConfig = DEFAULT_TIME_CONFIG,
) -> DataFrame:
    """Train a model of a db's mean CPU usage per run from the workload's op, size and workers.

    Every fifth run is ``held_out`` of training, so its prediction shows the out-of-sample error.
    The ridge regression model is saved as ``cpu_model`` for ``predict_cpu``.
    """
    windows = build_run_windows(
        read_measured_runs(spark, data_dir, clock, "workload"), clock
    )
    runs = materialize(
        windows.summaries(read_samples(spark, data_dir, CPU_USER), "run_id", "workload")
        .withColumn("actual_cpu", mean_value())
        .withColumn("held_out", col("run_id") % _HOLDOUT_MODULUS == 0)
    )
    train_df = runs.filter(~col("held_out"))
    if train_df.isEmpty():
        predictions = runs.withColumn("predicted_cpu", lit(None).cast("double"))
    else:
        regression = LinearRegression(
            labelCol="actual_cpu",
            predictionCol="predicted_cpu",
            solver="normal",
            regParam=_RIDGE_REG_PARAM,
        )
        model = regression.fit(_with_features(train_df))
        output_path = resolve_output_folder(spark, out_dir, "learn_cpu_from_workload")
        model.write().overwrite().save(f"{output_path}/{MODEL_FOLDER}")
        predictions = model.transform(_with_features(runs))
    return predictions.select("run_id", "held_out", "actual_cpu", "predicted_cpu")


def predict_cpu(workloads: DataFrame, out_dir: str) -> DataFrame:
    """Add ``predicted_cpu`` for each ``workload`` name, using the model saved in ``out_dir``."""
    model = LinearRegressionModel.load(f"{out_dir}/{MODEL_FOLDER}")
    return model.transform(_with_features(workloads)).select(
        *workloads.columns, "predicted_cpu"
    )


def _with_features(workloads: DataFrame) -> DataFrame:
    """Add ``features``: categorical parameters, pairwise interactions, and log size and workers.

    The numeric features let the model generalize to unseen sizes and worker counts.
    """
    # Names are entered manually, so tolerate uppercase letters and a missing trailing '#'.
    normalized_name = concat(lower(base_name(col("workload"))), lit("#"))
    params = {
        key: coalesce(col("_attributes")[key], lit("")) for key in WORKLOAD_PARAMETERS
    }
    feature_cols = {
        **{f"_{key}": value for key, value in params.items()},
        **{
            f"_{a}_{b}": concat_ws("#", params[a], params[b])
            for a, b in combinations(params, 2)
        },
        **{f"_log_{key}": _log_magnitude(params[key]) for key in ("size", "workers")},
    }
    raw_features = workloads.withColumn(
        "_attributes", folder_attributes(normalized_name)
    ).withColumns(feature_cols)
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    return hasher.transform(raw_features)


def _log_magnitude(text: Column) -> Column:
    """Return the base-2 logarithm of a count such as ``16`` or ``64k``, or 0 for any other text."""
    pattern = r"\A(\d{1,15})([kmg]?)b?\z"
    number = regexp_extract(text, pattern, 1).try_cast("double")
    unit_exponent = array_position(
        lit(["k", "m", "g"]), regexp_extract(text, pattern, 2)
    )
    return coalesce(log2(number) + 10 * unit_exponent, lit(0.0))
