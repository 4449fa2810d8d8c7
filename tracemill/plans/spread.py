"""Analyse how many machines each job's tasks are scheduled on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import is_event_type
from tracemill.plans.analysis import Analysis
from tracemill.schema import SCHEDULE
from tracemill.sources.logs import DataRoot


def summarise_job_placements(task_events: DataFrame) -> DataFrame:
    """Summarise each job's SCHEDULE events: event count, distinct machine count and a multi-task flag.

    Unlike ``machines``, ``places`` counts a null machine ID as a machine. A job has multiple tasks if and
    only if its minimum and maximum task index differ, which avoids a second distinct count.
    """
    per_machine = (
        task_events.filter(is_event_type(SCHEDULE))
        .groupBy("job_id", "machine_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("task_index").alias("low"),
            F.max("task_index").alias("high"),
        )
    )
    return per_machine.groupBy("job_id").agg(
        F.sum("rows").alias("placements"),
        F.count("machine_id").alias("machines"),
        F.count("*").alias("places"),
        (F.min("low") < F.max("high")).alias("has_several_tasks"),
    )


def job_spread(task_events: DataFrame) -> DataFrame:
    """Build a histogram of machines per job, for jobs with multiple scheduled tasks."""
    return build_job_histogram(
        summarise_job_placements(task_events).filter("has_several_tasks"), "machines"
    )


def job_spread_as_written(task_events: DataFrame) -> DataFrame:
    """Build the legacy histogram over jobs scheduled more than once, counting a null machine ID as a machine."""
    jobs = summarise_job_placements(task_events).filter(F.col("placements") > 1)
    return build_job_histogram(jobs.withColumn("machines", F.col("places")), "machines")


def build_job_histogram(jobs: DataFrame, column: str) -> DataFrame:
    """Count jobs per value of ``column``, sorted ascending by that value."""
    return jobs.groupBy(column).agg(F.count("*").alias("jobs")).orderBy(column)


JOB_SPREAD = Analysis("q5_job_spread", job_spread, ("task_events",))
JOB_SPREAD_AS_WRITTEN = Analysis(
    "q5_job_spread_as_written", job_spread_as_written, ("task_events",)
)


def run_job_spread(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the histogram of machines per job, for jobs with multiple scheduled tasks."""
    return JOB_SPREAD.run(spark, data_root, result_root)


def run_job_spread_as_written(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the histogram of machines per job, for jobs scheduled more than once."""
    return JOB_SPREAD_AS_WRITTEN.run(spark, data_root, result_root)
