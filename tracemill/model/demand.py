"""Compare the resource requests of tasks with their actual usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.columns import stack_labelled_rows
from tracemill.schema import RESOURCES, TASK_KEY


def compute_task_means(
    task_events: DataFrame, task_usage: DataFrame, *usage_aggregates: Column
) -> DataFrame:
    """Return the unweighted mean of each request and usage column, under the same name, per task present in both logs.

    Each log is read once for all resources and aggregated to one row per task before the join.
    """
    requests_df = task_events.groupBy(*TASK_KEY).agg(
        *(F.avg(r.request).alias(r.request) for r in RESOURCES)
    )
    usage_df = task_usage.groupBy(*TASK_KEY).agg(
        *(F.avg(r.usage).alias(r.usage) for r in RESOURCES), *usage_aggregates
    )
    return requests_df.join(usage_df, list(TASK_KEY))


def unpivot_by_resource(task_means: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot task means to one row per task and ``resource``. ``requested`` and ``used`` may be null."""
    cols_by_resource = {
        r.name: {"requested": r.request, "used": r.usage} for r in RESOURCES
    }
    return task_means.select(
        *TASK_KEY, *extra_cols, stack_labelled_rows("resource", cols_by_resource)
    )


def get_request_usage_pairs(task_means: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows of ``unpivot_by_resource`` that have both a request and a usage value."""
    return unpivot_by_resource(task_means, *extra_cols).dropna(
        subset=["requested", "used"]
    )
