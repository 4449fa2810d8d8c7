"""Detection of machine-hours that are anomalous relative to the rest of the fleet."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_finite_duration, has_event_time, period_index
from tracemill.functions.columns import is_event_type
from tracemill.model.load import mean_window_load
from tracemill.model.machines import compute_mean_capacity
from tracemill.model.tasks import filter_events_with_machine
from tracemill.operators.intervals import split_into_periods
from tracemill.schema import CPU, EVICT, FAIL, HOUR, MEMORY, TASK_KEY, TRACE_START
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log

# Maps each signal to a transform that makes its distribution roughly symmetric, and a minimum standard
# deviation on that scale. The square root of a Poisson count has a standard deviation of about 0.5.
_SIGNALS = {
    "cpu_utilisation": (F.sqrt, 0.01),
    "memory_utilisation": (F.sqrt, 0.01),
    "cycles_per_instruction": (F.log, 0.01),
    "memory_accesses_per_instruction": (F.log, 0.01),
    "failures": (F.sqrt, 0.5),
    "evictions": (F.sqrt, 0.5),
}
# The 99.9th percentile of the chi-squared distribution with six degrees of freedom, one per signal.
ANOMALY_THRESHOLD = 22.458
# A small amount of shrinkage keeps the correlation matrix invertible.
_SHRINKAGE = 0.05


def learn_machine_anomalies(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Fit a baseline of normal machine-hours and flag those that deviate from it.

    The baseline is the joint mean and covariance of load, hardware counters, failures and evictions.
    ``score`` is the squared Mahalanobis distance from it, which detects unusual combinations as well as
    extreme values. Missing signals are imputed with the mean. ``main_signal`` has the largest absolute z-score.
    """
    logs = (
        read_log(spark, data_root, log)
        for log in ("machine_events", "task_events", "task_usage")
    )
    hourly_signals = materialise(machine_hours(*logs))
    # Extreme outliers inflate the variance of the first fit and mask smaller ones, so refit without them.
    inliers = materialise(
        _add_anomaly_scores(hourly_signals, normal=hourly_signals).drop("z")
    ).filter(F.col("score") <= ANOMALY_THRESHOLD)
    abs_z_scores = [
        F.struct(F.abs(F.col("z")[i]), F.lit(name).alias("name"))
        for i, name in enumerate(_SIGNALS)
    ]
    return _add_anomaly_scores(hourly_signals, normal=inliers).select(
        *hourly_signals.columns,
        "score",
        (F.col("score") > ANOMALY_THRESHOLD).alias("is_anomaly"),
        F.greatest(*abs_z_scores)["name"].alias("main_signal"),
    )


def machine_hours(
    machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute the signals for each machine-hour that has a measurement, failure or eviction."""
    key_columns = ["machine_id", "hour_no"]
    counters = ("cycles_per_instruction", "memory_accesses_per_instruction")
    observed_us = F.max("end_us") - F.min("start_us")
    hourly_usage = (
        split_into_periods(task_usage.filter(has_finite_duration()), HOUR, "hour_no")
        .groupBy(*key_columns)
        .agg(
            mean_window_load(CPU.usage, observed_us).alias("cpu_load"),
            mean_window_load(MEMORY.usage, observed_us).alias("memory_load"),
            *(F.avg(counter).alias(counter) for counter in counters),
        )
    )
    interruptions = filter_events_with_machine(task_events, EVICT, FAIL).filter(
        has_event_time() & (F.col("time_us") >= TRACE_START)
    )
    interruption_counts = (
        interruptions.select(*TASK_KEY, "time_us", "event_type", "machine_id")
        .distinct()
        .groupBy("machine_id", period_index("time_us", HOUR).alias("hour_no"))
        .agg(
            F.count_if(is_event_type(FAIL)).alias("failures"),
            F.count_if(is_event_type(EVICT)).alias("evictions"),
        )
    )
    return (
        hourly_usage.join(interruption_counts, key_columns, "full")
        .join(compute_mean_capacity(machine_events), "machine_id", "left")
        .withColumn("cpu_utilisation", F.try_divide("cpu_load", "cpus"))
        .withColumn("memory_utilisation", F.try_divide("memory_load", "memory"))
        .fillna(0, ["failures", "evictions"])
        .select(*key_columns, *_SIGNALS)
    )


def _add_anomaly_scores(hourly_signals: DataFrame, normal: DataFrame) -> DataFrame:
    """Add the z-scores ``z`` and the anomaly ``score``, using the ``normal`` machine-hours as the baseline."""
    signals = [transform(F.col(name)) for name, (transform, _) in _SIGNALS.items()]
    moments = normal.agg(
        *(F.struct(F.avg(signal), F.stddev_pop(signal)) for signal in signals)
    ).first()
    z_scores = [
        F.coalesce((signal - F.lit(mean)) / max(stddev or 0.0, min_stddev), F.lit(0.0))
        for signal, (mean, stddev), (_, min_stddev) in zip(
            signals, moments, _SIGNALS.values()
        )
    ]
    correlations = _compute_correlation_matrix(
        normal.select(F.array(z_scores).alias("z"))
    )
    return hourly_signals.withColumn("z", F.array(z_scores)).withColumn(
        "score", _squared_mahalanobis_distance(correlations)
    )


def _compute_correlation_matrix(standardised: DataFrame) -> np.ndarray:
    pairs = list(combinations(range(len(_SIGNALS)), 2))
    mean_products = standardised.selectExpr(
        *(f"avg(z[{i}] * z[{j}])" for i, j in pairs)
    ).first()
    matrix = np.eye(len(_SIGNALS))
    for (i, j), mean_product in zip(pairs, mean_products):
        matrix[i, j] = matrix[j, i] = (1 - _SHRINKAGE) * (mean_product or 0.0)
    return matrix


def _squared_mahalanobis_distance(correlations: np.ndarray) -> Column:
    """Sum the squared projections of ``z`` onto the principal axes, each divided by that axis's variance."""
    variances, eigenvectors = np.linalg.eigh(correlations)
    projections = [
        sum(float(weight) * F.col("z")[i] for i, weight in enumerate(axis))
        for axis in eigenvectors.T
    ]
    return sum(
        F.pow(projection, 2) / float(variance)
        for projection, variance in zip(projections, variances)
    )
