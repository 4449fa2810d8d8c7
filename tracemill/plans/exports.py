"""Export analysis results as parallel arrays for charting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import stack_labelled_rows
from tracemill.functions.statistics import sum_where
from tracemill.plans.pressure import EVICTIONS_BY_UTILISATION
from tracemill.plans.requests import USAGE_PER_REQUEST
from tracemill.schema import MACHINE_RESOURCES, RESOURCES, Resource
from tracemill.sources.logs import DataRoot
from tracemill.sources.results import ResultStore

FULL_UTILISATION = 1.0


def series(x_col: str, *value_cols: str, where: Column | None = None) -> Column:
    """Aggregate rows into an array of chart points, sorted ascending by ``x_col``.

    Intended for bucketed results, whose size depends on the bucket width rather than the input size.
    """
    point = F.struct(x_col, *value_cols)
    return F.sort_array(
        F.collect_list(point if where is None else F.when(where, point))
    )


def export_usage_series(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Export each resource's request buckets with the mean and standard deviation of usage."""
    buckets = USAGE_PER_REQUEST.over(spark, data_root)
    series_df = buckets.groupBy("resource").agg(
        series("requested", "mean_used", "std_used").alias("points")
    )
    arrays_df = series_df.select(
        "resource",
        F.col("points.requested").alias("values"),
        F.col("points.mean_used").alias("avg"),
        F.col("points.std_used").alias("std"),
    )
    saved_df = _save_as_json_object(
        ResultStore(spark, result_root), "usage_series", arrays_df, RESOURCES
    )
    return saved_df.toDF("resource", "requests", "means", "stds")


def export_eviction_curve(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Export the cumulative eviction curve clipped at full utilisation, with the count of clipped evictions."""
    is_in_range = F.col("utilisation") <= FULL_UTILISATION
    by_resource = EVICTIONS_BY_UTILISATION.over(spark, data_root).groupBy("resource")
    series_df = by_resource.agg(
        series("utilisation", "cumulative_evictions", where=is_in_range).alias(
            "points"
        ),
        sum_where(~is_in_range, "evictions").alias("evictions_clipped"),
    )
    arrays_df = series_df.filter(F.size("points") > 0).select(
        "resource",
        F.col("points.utilisation").alias("resource_percent_usage"),
        F.col("points.cumulative_evictions").alias("cumulative_freq"),
        "evictions_clipped",
    )
    saved_df = _save_as_json_object(
        ResultStore(spark, result_root), "eviction_curve", arrays_df, MACHINE_RESOURCES
    )
    return saved_df.toDF("resource", "utilisations", "cumulative", "evictions_clipped")


def _save_as_json_object(
    store: ResultStore, name: str, df: DataFrame, resources: Sequence[Resource]
) -> DataFrame:
    """Save one row per resource as a single JSON object keyed by resource, and read it back as rows."""
    keys = [resource.name for resource in resources]
    content = F.struct(*df.drop("resource").columns)
    json_fields = [
        F.any_value(F.when(F.col("resource") == key, content), True).alias(key)
        for key in keys
    ]
    store.save(name, df.agg(*json_fields))
    saved_df = store.load(name).select(
        stack_labelled_rows("resource", {key: {"content": key} for key in keys})
    )
    return saved_df.dropna(subset="content").select("resource", "content.*")
