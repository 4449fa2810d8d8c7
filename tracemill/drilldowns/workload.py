"""Drilldowns for the scheduling class, eviction and job spread metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import is_event_type
from tracemill.plans.classes import (
    CLASS_DISTRIBUTION,
    count_rows_per_entity,
    summarise_tasks_by_class,
)
from tracemill.plans.exports import series
from tracemill.plans.spread import summarise_job_placements, build_job_histogram
from tracemill.schema import EVICT, RESOURCES, TASK_KEY
from tracemill.sources.logs import DataRoot, read_log


def complete_task_events(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return task events usable by every analysis: machine ID, scheduling class and all requests are non-null."""
    required_cols = [
        "machine_id",
        "scheduling_class",
        *(resource.request for resource in RESOURCES),
    ]
    complete_events = read_log(spark, data_root, "task_events").dropna(
        subset=required_cols
    )
    return complete_events.select(*TASK_KEY, "time_us", "event_type", *required_cols)


def events_per_priority(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count task events by scheduling class and priority to show how the two correlate."""
    events = read_log(spark, data_root, "task_events")
    return events.groupBy("scheduling_class", "priority").agg(F.count("*").alias("n"))


def events_per_type(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count rows by event type for the machine, job and task logs, combined in one table."""
    logs = {
        entity: read_log(spark, data_root, f"{entity}_events")
        for entity in ("machine", "job", "task")
    }
    return count_rows_per_entity("event_type", **logs)


def class_distribution_series(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Serialise the scheduling class distribution as one JSON object of parallel arrays per entity, for a bar chart."""
    counts = CLASS_DISTRIBUTION.over(spark, data_root)
    entity_series = counts.groupBy("entity").agg(
        series("scheduling_class", "n").alias("bars")
    )
    arrays = F.struct(
        F.col("bars.scheduling_class").alias("classes"), F.col("bars.n").alias("counts")
    )
    return entity_series.select("entity", F.to_json(arrays).alias("series"))


def evicted_tasks_per_job(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count the distinct evicted tasks that each job contributes to each scheduling class's eviction probability."""
    evicted_tasks = summarise_tasks_by_class(
        read_log(spark, data_root, "task_events").filter(is_event_type(EVICT))
    )
    return evicted_tasks.groupBy("scheduling_class", "job_id").agg(
        F.count("*").alias("evicted")
    )


def machines_per_job(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the exact number of distinct machines on which each job was scheduled."""
    return summarise_job_placements(read_log(spark, data_root, "task_events")).select(
        "job_id", "machines"
    )


def jobs_placed_repeatedly(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return jobs with multiple placements. The single-task ones explain the gap between the two spread metrics."""
    jobs = summarise_job_placements(read_log(spark, data_root, "task_events"))
    return jobs.filter(F.col("placements") > 1).select(
        "job_id", "placements", "has_several_tasks"
    )


def job_size_histogram(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Build a histogram of jobs by task count, as a baseline for their spread across machines."""
    events = read_log(spark, data_root, "task_events")
    return build_job_histogram(
        events.groupBy("job_id").agg(F.count_distinct("task_index").alias("tasks")),
        "tasks",
    )
