"""Analyse whether evictions coincide with high machine utilisation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.rounding import round_exact
from tracemill.model.load import compute_utilisation_with_evictions
from tracemill.plans.analysis import Analysis
from tracemill.sources.logs import DataRoot

_INPUT_LOGS = ("machine_events", "task_events", "task_usage")


def evictions_by_utilisation(
    machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute cumulative evictions per resource by ascending utilisation, rounded to three decimal places.

    Only machines with at least one eviction are included, and every utilisation level they reached has
    a row. Evictions outside their machine's measurement period are excluded.
    """
    return _build_cumulative_curve(
        machine_events, task_events, task_usage, evictions=F.col("points")
    )


def evictions_by_utilisation_as_written(
    machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute the legacy curve, which ignores all of a machine's evictions if any precedes its first measurement."""
    eviction_count = F.when(
        F.col("first_point_us") < F.col("first_edge_us"), 0
    ).otherwise(F.col("points"))
    return _build_cumulative_curve(
        machine_events, task_events, task_usage, evictions=eviction_count
    )


def _build_cumulative_curve(
    machine_events: DataFrame,
    task_events: DataFrame,
    task_usage: DataFrame,
    evictions: Column,
) -> DataFrame:
    _, segments = compute_utilisation_with_evictions(
        machine_events, task_events, task_usage
    )
    buckets = (
        segments.filter(F.col("first_point_us").isNotNull())
        .groupBy("resource", round_exact(F.col("utilisation"), 3).alias("utilisation"))
        .agg(F.sum(evictions).alias("evictions"))
    )
    # Bucketing limits each window partition to 1,000 rows per unit of utilisation, regardless of input size.
    window = Window.partitionBy("resource").orderBy("utilisation")
    curve = buckets.withColumn("cumulative_evictions", F.sum("evictions").over(window))
    return curve.orderBy("resource", "utilisation")


EVICTIONS_BY_UTILISATION = Analysis(
    "q7_evictions_by_utilisation", evictions_by_utilisation, _INPUT_LOGS
)
EVICTIONS_BY_UTILISATION_AS_WRITTEN = Analysis(
    "q7_evictions_by_utilisation_as_written",
    evictions_by_utilisation_as_written,
    _INPUT_LOGS,
)


def run_evictions_by_utilisation(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the cumulative evictions by CPU and memory utilisation."""
    return EVICTIONS_BY_UTILISATION.run(spark, data_root, result_root)


def run_evictions_by_utilisation_as_written(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the legacy eviction curve.

    A machine with an eviction before its first measurement contributes zero evictions.
    """
    return EVICTIONS_BY_UTILISATION_AS_WRITTEN.run(spark, data_root, result_root)
