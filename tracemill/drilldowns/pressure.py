"""Drilldowns for the evictions-by-utilisation curve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_positive_duration, has_event_time
from tracemill.functions.columns import is_event_type
from tracemill.model.load import build_load_segments, with_capacity
from tracemill.model.machines import compute_mean_capacity
from tracemill.model.tasks import (
    deduplicate_events_with_machine,
    filter_events_with_machine,
)
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import count_points_in_intervals
from tracemill.operators.running import running_sum
from tracemill.plans.exports import FULL_UTILISATION
from tracemill.plans.pressure import EVICTIONS_BY_UTILISATION
from tracemill.schema import CPU, EVICT, JOB_KEY, MACHINE_KEY, SCHEDULE, TASK_KEY
from tracemill.sources.logs import DataRoot, read_log


def eviction_log(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return deduplicated evictions with a non-null machine ID, ordered by time."""
    evictions = deduplicate_events_with_machine(
        read_log(spark, data_root, "task_events"), EVICT
    )
    return evictions.orderBy("time_us", "machine_id", *TASK_KEY)


def cumulative_evictions(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count cluster-wide EVICT rows per timestamp, with a running total."""
    evictions = read_log(spark, data_root, "task_events").filter(
        has_event_time() & is_event_type(EVICT)
    )
    counts = evictions.groupBy("time_us").agg(F.count("*").alias("evictions"))
    return KeyGroups.measure([], evictions).scan(
        counts, ["time_us"], cumulative_evictions=running_sum("evictions")
    )


def evicting_machines(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the mean capacity of machines with an eviction. Only these contribute to the eviction curve."""
    machine_ids = (
        filter_events_with_machine(read_log(spark, data_root, "task_events"), EVICT)
        .select("machine_id")
        .distinct()
    )
    return compute_mean_capacity(read_log(spark, data_root, "machine_events")).join(
        machine_ids, "machine_id", "left_semi"
    )


def evictions_per_placement(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count SCHEDULE and EVICT rows per known machine (0 if none) and compute evictions per placement."""
    events = filter_events_with_machine(
        read_log(spark, data_root, "task_events"), SCHEDULE, EVICT
    )
    counts = events.groupBy("machine_id").agg(
        F.count_if(is_event_type(SCHEDULE)).alias("placements"),
        F.count_if(is_event_type(EVICT)).alias("evictions"),
    )
    machines = (
        read_log(spark, data_root, "machine_events").select("machine_id").distinct()
    )
    machine_counts = machines.join(counts, "machine_id", "left").fillna(0)
    return machine_counts.withColumn("ratio", F.try_divide("evictions", "placements"))


def peak_utilisation(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute peak load and utilisation per machine and resource, the highest point reached on the eviction curve."""
    usage = read_log(spark, data_root, "task_usage")
    machine_groups = KeyGroups.measure(MACHINE_KEY, usage)
    segments = build_load_segments(
        machine_groups, usage.filter(has_positive_duration())
    )
    peaks = segments.groupBy("machine_id", "resource").agg(
        F.max("level").alias("level")
    )
    peaks_with_capacity = with_capacity(
        machine_groups, peaks, read_log(spark, data_root, "machine_events")
    )
    return peaks_with_capacity.withColumnRenamed("level", "peak_load")


def evictions_per_segment(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count the EVICT rows in each segment of each machine's CPU load curve."""
    usage = read_log(spark, data_root, "task_usage")
    evictions = filter_events_with_machine(
        read_log(spark, data_root, "task_events"), EVICT
    )
    machine_groups = KeyGroups.measure(MACHINE_KEY, usage, evictions)
    segments = build_load_segments(
        machine_groups, usage.filter(has_positive_duration()), [CPU]
    )
    segments = segments.select(
        "machine_id", "start_us", "end_us", F.col("level").alias("cpu_load")
    )
    return count_points_in_intervals(machine_groups, segments, evictions, "evictions")


def job_load_curve(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Build each job's CPU load step function across all its machines, to attribute load peaks to jobs."""
    usage = read_log(spark, data_root, "task_usage")
    segments = build_load_segments(
        KeyGroups.measure(JOB_KEY, usage), usage.filter(has_positive_duration()), [CPU]
    )
    return segments.selectExpr(
        "job_id", "start_us", "end_us", "active AS active_rows", "level AS cpu_load"
    )


def eviction_curve_within_capacity(
    spark: SparkSession, data_root: DataRoot
) -> DataFrame:
    """Filter the eviction curve to the charted range, up to and including full utilisation."""
    return EVICTIONS_BY_UTILISATION.over(spark, data_root).filter(
        F.col("utilisation") <= FULL_UTILISATION
    )
