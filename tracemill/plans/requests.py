"""Analyse whether tasks that request more CPU, memory or disk also use more."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.rounding import round_exact
from tracemill.model.demand import (
    unpivot_by_resource,
    get_request_usage_pairs,
    compute_task_means,
)
from tracemill.plans.analysis import Analysis
from tracemill.sources.logs import DataRoot

_DECIMAL_PLACES = 2
_INPUT_LOGS = ("task_events", "task_usage")


def request_bucket() -> Column:
    """Return a task's mean ``requested`` amount, rounded to two decimal places."""
    return round_exact(F.col("requested"), _DECIMAL_PLACES)


def usage_per_request(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Compute usage statistics per request bucket, sorted ascending. Tasks have equal weight regardless of runtime."""
    pairs = get_request_usage_pairs(compute_task_means(task_events, task_usage))
    return _compute_usage_statistics(pairs, request_bucket(), F.col("used")).orderBy(
        "resource", "requested"
    )


def usage_per_request_rounded(
    task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute usage statistics with each task's mean request and usage rounded half-up.

    Tasks without a request are grouped into a null bucket.
    """
    pairs = unpivot_by_resource(compute_task_means(task_events, task_usage))
    return _compute_usage_statistics(
        pairs, F.round("requested", _DECIMAL_PLACES), F.round("used", _DECIMAL_PLACES)
    )


def usage_per_request_exact(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Compute usage statistics per distinct, unrounded mean request, sorted ascending."""
    pairs = get_request_usage_pairs(compute_task_means(task_events, task_usage))
    return _compute_usage_statistics(pairs, F.col("requested"), F.col("used")).orderBy(
        "resource", "requested"
    )


def _compute_usage_statistics(
    pairs: DataFrame, requested: Column, used: Column
) -> DataFrame:
    buckets = pairs.withColumns({"requested": requested, "used": used}).groupBy(
        "resource", "requested"
    )
    return buckets.agg(
        F.avg("used").alias("mean_used"), F.stddev_pop("used").alias("std_used")
    )


USAGE_PER_REQUEST = Analysis("q6_usage_per_request", usage_per_request, _INPUT_LOGS)
USAGE_PER_REQUEST_ROUNDED = Analysis(
    "q6_usage_per_request_rounded", usage_per_request_rounded, _INPUT_LOGS
)
USAGE_PER_REQUEST_EXACT = Analysis(
    "q6_usage_per_request_exact", usage_per_request_exact, _INPUT_LOGS
)


def run_usage_per_request(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return usage statistics per request bucket."""
    return USAGE_PER_REQUEST.run(spark, data_root, result_root)


def run_usage_per_request_rounded(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return usage statistics with requests and usage both rounded half-up."""
    return USAGE_PER_REQUEST_ROUNDED.run(spark, data_root, result_root)


def run_usage_per_request_exact(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return usage statistics per unrounded request."""
    return USAGE_PER_REQUEST_EXACT.run(spark, data_root, result_root)
