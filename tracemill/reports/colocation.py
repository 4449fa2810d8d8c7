"""Reports on tasks and jobs that ran concurrently on the same machine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    has_finite_duration,
    has_positive_duration,
    duration_us,
)
from tracemill.operators.groups import KeyGroups, key_by_key
from tracemill.operators.intervals import (
    covered_periods,
    find_overlapping_pairs,
    join_on_contained_start,
)
from tracemill.schema import HOUR, JOB_KEY, MACHINE_KEY, TASK_KEY
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log

MIN_SHARED_TIME = HOUR


def anti_affinity_violations(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find pairs of tasks in the same job that overlapped on a machine despite an anti-affinity restriction.

    Usage measurements are first merged into continuous intervals (stays) per task and machine. Only
    overlaps involving at least one restricted task are searched for.
    """
    restricted_events = read_log(spark, data_root, "task_events").filter(
        "different_machines_restriction"
    )
    restricted_tasks = restricted_events.select(
        *TASK_KEY, F.lit(True).alias("restricted")
    ).distinct()
    usage = read_log(spark, data_root, "task_usage")
    usage_intervals = usage.filter(has_positive_duration()).select(
        *TASK_KEY, "machine_id", "start_us", "end_us"
    )
    restricted_jobs = materialise(restricted_events.select("job_id").distinct())
    job_groups = KeyGroups.measure(JOB_KEY, usage)
    candidates = job_groups.join(usage_intervals, restricted_jobs, "left_semi")

    task_groups = job_groups.refined(["task_index"], usage)
    stays = materialise(
        task_groups.join(
            covered_periods(task_groups.refined(MACHINE_KEY, usage), candidates),
            restricted_tasks,
            "left",
        )
    )
    job_machine_groups = KeyGroups.measure([*JOB_KEY, *MACHINE_KEY], stays)
    restricted = stays.filter("restricted")
    unrestricted = stays.filter(F.col("restricted").isNull())
    overlaps = join_on_contained_start(
        job_machine_groups, restricted, stays
    ).unionByName(join_on_contained_start(job_machine_groups, unrestricted, restricted))

    pair_cols = ("outer.task_index", "inner.task_index")
    return (
        overlaps.groupBy(
            "job_id",
            "machine_id",
            F.least(*pair_cols).alias("task_a"),
            F.greatest(*pair_cols).alias("task_b"),
        )
        .agg(F.min("inner.start_us").alias("first_us"))
        .filter(F.col("task_a") < F.col("task_b"))
    )


def job_colocation_pairs(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find pairs of jobs that ran concurrently on the same machines for at least an hour in total.

    Usage measurements are merged into continuous intervals (stays) per job and machine. Jobs whose stays
    total less than an hour cannot qualify and are filtered out before the overlap join.
    """
    usage = read_log(spark, data_root, "task_usage")
    job_groups = KeyGroups.measure(JOB_KEY, usage)
    stays = covered_periods(
        job_groups.refined(MACHINE_KEY, usage), usage.filter(has_finite_duration())
    )
    # Capping each duration at the threshold prevents overflow in the sum without changing the filter result.
    with_totals = job_groups.totals(
        stays,
        present_us=F.sum(F.least(duration_us(), F.lit(MIN_SHARED_TIME)).cast("double")),
    )
    candidates = materialise(
        with_totals.filter(F.col("present_us") >= MIN_SHARED_TIME).drop("present_us")
    )

    return (
        _sum_overlap_per_machine(KeyGroups.measure(MACHINE_KEY, usage), candidates)
        .groupBy("job_a", "job_b")
        .agg(F.sum("shared_us").alias("shared_us"), F.count("*").alias("machines"))
        .filter(F.col("shared_us") >= MIN_SHARED_TIME)
    )


@key_by_key
def _sum_overlap_per_machine(machines: KeyGroups, stays: DataFrame) -> DataFrame:
    """Sum the overlap duration per machine and job pair.

    For non-skewed machines, pairs are aggregated within their partition, so they are shuffled only once, by job pair.
    """
    overlap_us = F.least("outer.end_us", "inner.end_us") - F.col("inner.start_us")
    pair_cols = ("outer.job_id", "inner.job_id")
    return (
        find_overlapping_pairs(machines, stays, "job_id")
        .groupBy(
            "machine_id",
            F.least(*pair_cols).alias("job_a"),
            F.greatest(*pair_cols).alias("job_b"),
        )
        .agg(F.sum(overlap_us).alias("shared_us"))
    )
