"""Drilldowns for the usage-per-request metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_finite_duration, resource_seconds
from tracemill.functions.rounding import round_exact
from tracemill.ingest.scans import scan_catalog_table
from tracemill.model.demand import get_request_usage_pairs, compute_task_means
from tracemill.schema import CPU, MEMORY, RESOURCES, TASK_KEY
from tracemill.sources.logs import DataRoot, read_log


def delivered_usage(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Parse CPU, memory and disk usage from raw shard lines awaiting ingestion. Malformed numbers become null."""
    fields = [*TASK_KEY, *(resource.usage for resource in RESOURCES)]
    parsed_usage = scan_catalog_table(spark, data_root, "task_usage", fields)
    return parsed_usage.withColumnsRenamed(
        {resource.usage: f"{resource.name}_used" for resource in RESOURCES}
    )


def requested_and_used(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the mean request and mean usage per task and resource, before bucketing."""
    task_means = compute_task_means(
        read_log(spark, data_root, "task_events"),
        read_log(spark, data_root, "task_usage"),
    )
    return get_request_usage_pairs(task_means)


def request_errors(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compare usage with requests per job and resource: bias, MAE, RMSE and usage-to-request ratio."""
    error = F.col("used") - F.col("requested")
    return (
        requested_and_used(spark, data_root)
        .groupBy("job_id", "resource")
        .agg(
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_error"),
            F.sqrt(F.avg(F.pow(error, 2))).alias("rms_error"),
            F.try_divide(F.sum("used"), F.sum("requested")).alias("used_per_requested"),
            F.count_if(error > 0).alias("tasks_over"),
        )
    )


def request_buckets(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Bucket each distinct mean CPU request with both exact and half-up rounding to show where they differ."""
    events = read_log(spark, data_root, "task_events").filter(
        F.col(CPU.request).isNotNull()
    )
    task_requests = events.groupBy(*TASK_KEY).agg(F.avg(CPU.request).alias("requested"))
    return task_requests.groupBy("requested").agg(
        F.count("*").alias("tasks"),
        round_exact(F.col("requested"), 2).alias("exact_bucket"),
        F.round("requested", 2).alias("half_up_bucket"),
    )


def usage_per_grant(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the mean and standard deviation of memory usage, bucketed by assigned rather than requested memory."""
    usage = read_log(spark, data_root, "task_usage").dropna(
        subset=["assigned_memory_usage", MEMORY.usage]
    )
    return usage.groupBy(
        round_exact(F.col("assigned_memory_usage"), 2).alias("granted")
    ).agg(
        F.count("*").alias("samples"),
        F.avg(MEMORY.usage).alias("mean_used"),
        F.stddev_pop(MEMORY.usage).alias("std_used"),
    )


def cpu_time_per_rate(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Sum CPU time per CPU rate, rounded to three decimals, to show the distribution that per-task means hide."""
    usage = read_log(spark, data_root, "task_usage").filter(
        has_finite_duration() & F.col(CPU.usage).isNotNull()
    )
    by_rate = usage.groupBy(round_exact(F.col(CPU.usage), 3).alias("rate"))
    return by_rate.agg(resource_seconds(CPU.usage).alias("cpu_seconds"))
