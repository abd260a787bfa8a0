"""Unsupervised clustering of hosts by CPU profile."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, when

from loadlens.settings import CPU_SYSTEM, CPU_USER, CPU_WAIT
from loadlens.sources.tables import read_samples
from loadlens.storage import materialize_with_metrics, resolve_output_folder

MODEL_FOLDER = "host_group_model"
PROFILE_FEATURES = {"mean_usr": CPU_USER, "mean_sys": CPU_SYSTEM, "mean_wait": CPU_WAIT}

_MIN_POINTS = 30
_MAX_INITIALIZATIONS = 5

# Stop trying new initializations once at most this fraction of the variance is unexplained.
_COST_THRESHOLD = 0.25

# Round before scaling, which would otherwise amplify floating-point error in a constant feature.
_ROUND_DIGITS = 9


def learn_host_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, groups: int = 4
) -> DataFrame:
    """Cluster hosts with k-means on their standardized mean user, system and wait CPU.

    A host needs at least 30 samples of each. The scaler and centroids are saved as the pipeline
    ``host_group_model`` for ``assign_groups``.
    """
    host_profiles = build_host_profiles(
        read_samples(spark, data_dir, *PROFILE_FEATURES.values())
    )
    profiles, stats = materialize_with_metrics(host_profiles, hosts=count("*"))
    if not stats["hosts"]:
        return profiles.withColumn("group_no", lit(1))
    assembler = VectorAssembler(
        inputCols=[f"_{name}" for name in PROFILE_FEATURES], outputCol="_profile"
    )
    scaler = StandardScaler(withMean=True, inputCol="_profile", outputCol="features")
    preprocessor = Pipeline(stages=[assembler, scaler]).fit(
        _with_rounded_features(profiles)
    )
    total_variance = stats["hosts"] * len(PROFILE_FEATURES)
    kmeans_model = _fit_best_kmeans(
        preprocessor.transform(_with_rounded_features(profiles)),
        groups,
        _COST_THRESHOLD * total_variance,
    )
    model = PipelineModel([*preprocessor.stages, kmeans_model])
    output_path = resolve_output_folder(spark, out_dir, "learn_host_groups")
    model.write().overwrite().save(f"{output_path}/{MODEL_FOLDER}")
    return _predict_groups(profiles, model)


def build_host_profiles(samples: DataFrame) -> DataFrame:
    """Compute mean user, system and wait CPU for every host with enough samples of each."""
    cpu_values = {
        name: when(col("measurement") == measurement, col("value"))
        for name, measurement in PROFILE_FEATURES.items()
    }
    host_stats = (
        samples.dropna(subset="host")
        .groupBy("db", "host")
        .agg(
            *(avg(value).alias(name) for name, value in cpu_values.items()),
            least(*map(count, cpu_values.values())).alias("fewest"),
        )
    )
    return host_stats.filter(col("fewest") >= _MIN_POINTS).drop("fewest")


def assign_groups(profiles: DataFrame, out_dir: str) -> DataFrame:
    """Add the ``group_no`` of the nearest centroid, using the model saved in ``out_dir``."""
    return _predict_groups(profiles, PipelineModel.load(f"{out_dir}/{MODEL_FOLDER}"))


def _fit_best_kmeans(
    features: DataFrame, groups: int, target_cost: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        # The default solver fails if there are fewer distinct hosts than clusters.
        models.append(KMeans(k=groups, seed=seed, solver="row").fit(features))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _predict_groups(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    group_no = (col("prediction") + 1).alias("group_no")
    return model.transform(_with_rounded_features(profiles)).select(
        *profiles.columns, group_no
    )


def _with_rounded_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {f"_{name}": F.round(name, _ROUND_DIGITS) for name in PROFILE_FEATURES}
    )
