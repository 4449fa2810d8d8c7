"""Predict task resource usage from requests, and cluster tasks into workload profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.statistics import has_multiple_values
from tracemill.learning.linear import (
    MAX_ITERATIONS,
    check_convergence,
    is_held_out_job,
    predict_number,
    add_job_weights,
)
from tracemill.operators.groups import KeyGroups
from tracemill.schema import CPU, JOB_KEY, MEMORY, RESOURCES, TASK_KEY
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log

NUM_PROFILES = 4

# Offset added before the log transform to avoid log(0).
_SMALL_AMOUNT = 0.001
_TYPICAL_AMOUNT = 0.05


def learn_usage_from_request(
    spark: SparkSession,
    data_root: DataRoot,
    hashed_features: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a model to predict a task's mean CPU usage from its requests, scheduling class, priority and user.

    The model is linear in log space, so feature effects are multiplicative and outliers have little influence.
    """
    events = read_log(spark, data_root, "task_events")
    categorical_cols = ["scheduling_class", "priority", "user_hash"]
    request_cols = [resource.request for resource in RESOURCES]
    task_features = events.groupBy(*TASK_KEY).agg(
        *(F.avg(name).alias(name) for name in request_cols),
        *(F.max(name).alias(name) for name in categorical_cols)
    )
    mean_usage = (
        read_log(spark, data_root, "task_usage")
        .groupBy(*TASK_KEY)
        .agg(F.avg(CPU.usage).alias("cpu_used"))
    )
    tasks = task_features.join(mean_usage, list(TASK_KEY)).dropna(
        subset=[CPU.request, "cpu_used"]
    )
    examples = tasks.withColumns(
        {
            **{name: _log_scale(name) for name in request_cols},
            "asks_no_cpu": F.col(CPU.request) == 0,
            "held_out": is_held_out_job(),
            "label": _log_scale("cpu_used"),
        }
    )
    weighted = add_job_weights(KeyGroups.measure(JOB_KEY, events), examples)
    scored = predict_number(
        weighted,
        [*categorical_cols, "asks_no_cpu"],
        request_cols,
        hashed_features,
        max_iterations,
    )
    predicted_cpu = F.greatest(
        F.exp("prediction") * _TYPICAL_AMOUNT - _SMALL_AMOUNT, F.lit(0.0)
    )
    return scored.select(
        *TASK_KEY, "held_out", "cpu_used", predicted_cpu.alias("predicted")
    )


def _log_scale(col_name: str) -> Column:
    """Log-transform a column so that a typical value is near 0, which the model also imputes for missing values."""
    return F.log((F.col(col_name) + _SMALL_AMOUNT) / _TYPICAL_AMOUNT)


def learn_task_profiles(
    spark: SparkSession, data_root: DataRoot, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster tasks into four workload profiles using k-means on standardised CPU and memory usage.

    Profiles are numbered in ascending order of their centroid's total standardised usage.
    """
    metrics = {"cpu_used": CPU.usage, "memory_used": MEMORY.usage}
    usage = read_log(spark, data_root, "task_usage")
    mean_usage = usage.groupBy(*TASK_KEY).agg(
        *(F.avg(column).alias(name) for name, column in metrics.items())
    )
    tasks = materialise(mean_usage.dropna())
    stats = tasks.agg(
        *(
            F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in metrics
        )
    ).first()
    if not any(stddev for _, stddev in stats):
        return tasks.withColumn("profile", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(metrics, stats)
    ]
    features_df = tasks.withColumn("features", array_to_vector(F.array(standardised)))
    model = KMeans(k=NUM_PROFILES, seed=0, initSteps=4, maxIter=max_iterations).fit(
        features_df
    )
    check_convergence(model.summary.numIter, max_iterations)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    profile = (
        F.array_position(F.lit(clusters_by_usage), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(*tasks.columns, profile.alias("profile"))
