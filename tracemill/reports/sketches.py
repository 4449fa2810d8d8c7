"""Approximate usage reports, computed from bounded-size sketches that are built before the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.clock import period_index
from tracemill.functions.columns import stack_labelled_rows
from tracemill.schema import HOUR, RESOURCES, TASK_KEY
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import DataRoot, read_log
from tracemill.sources.tables import VersionedTable

HEAVY_JOB_SHARE_DENOMINATOR = 1000
QUANTILE_PERCENTS = (50, 90, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def approx_job_spread(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Estimate the distinct machine and task counts per job, with an error of about 1%."""
    usage = read_log(spark, data_root, "task_usage")
    return usage.groupBy("job_id").agg(
        F.count("*").alias("usage_rows"),
        _estimate_cardinality(F.hll_sketch_agg("machine_id", _HLL_PRECISION)).alias(
            "machines"
        ),
        _estimate_cardinality(F.hll_sketch_agg("task_index", _HLL_PRECISION)).alias(
            "tasks"
        ),
    )


def approx_heavy_jobs(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the jobs that account for at least 0.1% of usage rows, with their row counts.

    The aggregation needs only one counter per job, so the counts are exact.
    """
    usage = read_log(spark, data_root, "task_usage")
    counts = usage.groupBy("job_id").agg(F.count("*").alias("usage_rows"))
    return counts.filter(
        F.col("usage_rows") * HEAVY_JOB_SHARE_DENOMINATOR
        >= usage.agg(F.count("*")).scalar()
    )


def approx_usage_quantiles(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Estimate hourly percentiles of CPU, memory and disk usage over all measurements."""
    fractions = [percent / 100 for percent in QUANTILE_PERCENTS]
    agg_exprs = [
        F.struct(
            F.count(resource.usage).alias("samples"),
            F.percentile_approx(resource.usage, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        ).alias(resource.name)
        for resource in RESOURCES
    ]
    hourly_stats = (
        read_log(spark, data_root, "task_usage").groupBy(_hour_no()).agg(*agg_exprs)
    )
    unpivoted = hourly_stats.select(
        "hour_no",
        stack_labelled_rows(
            "resource", {r.name: {"summary": r.name} for r in RESOURCES}
        ),
    )
    percentile_map = F.map_from_arrays(
        F.lit(list(QUANTILE_PERCENTS)), "summary.estimates"
    )
    estimates = unpivoted.select(
        "resource",
        "hour_no",
        "summary.samples",
        F.explode(percentile_map).alias("pct", "estimate"),
    )
    return estimates.select("resource", "hour_no", "pct", "samples", "estimate")


def approx_active_tasks(
    spark: SparkSession, data_root: DataRoot, summary_path: str | None = None
) -> DataFrame:
    """Estimate hourly and cumulative distinct active task counts from persisted hourly sketches."""
    sketches = ActiveTaskSketches(
        spark, summary_path or new_scratch_path(spark, "active-tasks")
    )
    sketches.build(read_log(spark, data_root, "task_usage"))
    return sketches.per_hour()


class ActiveTaskSketches:
    """Hourly HyperLogLog sketches of the tasks in the usage log, which can be merged to query any range of hours."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def build(self, task_usage: DataFrame) -> None:
        sketch = F.hll_sketch_agg(F.xxhash64(*TASK_KEY), _HLL_PRECISION)
        self.table.replace(
            task_usage.groupBy(_hour_no()).agg(
                F.count("*").alias("usage_rows"), sketch.alias("sketch")
            )
        )

    def per_hour(self) -> DataFrame:
        # The unpartitioned window processes only one small sketch per hour, regardless of the task count.
        cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("hour_no"))
        return self.table.read().select(
            "hour_no",
            "usage_rows",
            _estimate_cardinality(F.col("sketch")).alias("tasks"),
            _estimate_cardinality(cumulative_sketch).alias("tasks_so_far"),
        )

    def between(self, first_hour: int, last_hour: int) -> DataFrame:
        """Return one row with the usage row count and estimated distinct tasks for an inclusive range of hours."""
        hourly_sketches = self.table.read().filter(
            F.col("hour_no").between(first_hour, last_hour)
        )
        return hourly_sketches.agg(
            F.coalesce(F.sum("usage_rows"), F.lit(0)).alias("usage_rows"),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("tasks"),
        )


def _hour_no() -> Column:
    return period_index("start_us", HOUR).alias("hour_no")


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes it depend only on the registers, not on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
