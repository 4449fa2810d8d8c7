"""Job and task distribution across scheduling classes, and eviction probability per class."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import is_event_type
from tracemill.functions.rounding import round_exact
from tracemill.plans.analysis import Analysis
from tracemill.schema import EVICT, TASK_KEY
from tracemill.sources.logs import DataRoot


def class_distribution(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Count distinct jobs and tasks per scheduling class.

    A job or task that changes class is counted in each of its classes. Null is treated as its own class.
    """
    jobs = job_events.select("job_id", "scheduling_class").distinct()
    tasks = task_events.select(*TASK_KEY, "scheduling_class").distinct()
    return count_rows_per_entity("scheduling_class", job=jobs, task=tasks)


def class_distribution_as_written(
    job_events: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Compute the legacy class distribution, which counts event rows rather than distinct jobs and tasks."""
    return count_rows_per_entity("scheduling_class", job=job_events, task=task_events)


def count_rows_per_entity(column: str, **entity_dfs: DataFrame) -> DataFrame:
    """Return the row count ``n`` per value of ``column`` in each named DataFrame, sorted by entity and value."""
    labelled_dfs = [
        df.select(F.lit(entity).alias("entity"), column)
        for entity, df in entity_dfs.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("entity", column)
        .agg(F.count("*").alias("n"))
    )
    return counts.orderBy("entity", column)


def eviction_probability(task_events: DataFrame) -> DataFrame:
    """Compute the fraction of each class's tasks that were evicted at least once while in that class."""
    return _eviction_probability_by_class(task_events, total=F.count("*"))


def eviction_probability_as_written(task_events: DataFrame) -> DataFrame:
    """Compute the legacy eviction metric: evicted tasks divided by the class's event row count."""
    return _eviction_probability_by_class(task_events, total=F.sum("event_rows"))


def summarise_tasks_by_class(task_events: DataFrame) -> DataFrame:
    """Return one row per task and non-null class, with an ``event_rows`` count and a ``was_evicted`` flag."""
    events_with_class = task_events.filter(F.col("scheduling_class").isNotNull())
    return events_with_class.groupBy(*TASK_KEY, "scheduling_class").agg(
        F.count("*").alias("event_rows"),
        F.bool_or(is_event_type(EVICT)).alias("was_evicted"),
    )


def with_eviction_probability(counts: DataFrame) -> DataFrame:
    """Add ``probability`` as ``evicted`` divided by ``total``, rounded to four decimal places."""
    return counts.withColumn(
        "probability", round_exact(F.col("evicted") / F.col("total"), 4)
    )


def _eviction_probability_by_class(task_events: DataFrame, total: Column) -> DataFrame:
    by_class = summarise_tasks_by_class(task_events).groupBy("scheduling_class")
    counts = by_class.agg(
        F.count_if("was_evicted").alias("evicted"), total.alias("total")
    )
    return with_eviction_probability(counts).orderBy("scheduling_class")


CLASS_DISTRIBUTION = Analysis(
    "q3_class_distribution", class_distribution, ("job_events", "task_events")
)
CLASS_DISTRIBUTION_AS_WRITTEN = Analysis(
    "q3_class_distribution_as_written",
    class_distribution_as_written,
    ("job_events", "task_events"),
)
EVICTION_PROBABILITY = Analysis(
    "q4_eviction_probability", eviction_probability, ("task_events",)
)
EVICTION_PROBABILITY_AS_WRITTEN = Analysis(
    "q4_eviction_probability_as_written",
    eviction_probability_as_written,
    ("task_events",),
)


def run_class_distribution(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the number of distinct jobs and tasks per scheduling class."""
    return CLASS_DISTRIBUTION.run(spark, data_root, result_root)


def run_class_distribution_as_written(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the number of job and task event rows per scheduling class."""
    return CLASS_DISTRIBUTION_AS_WRITTEN.run(spark, data_root, result_root)


def run_eviction_probability(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the fraction of each class's tasks that were evicted."""
    return EVICTION_PROBABILITY.run(spark, data_root, result_root)


def run_eviction_probability_as_written(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the ratio of evicted tasks to event rows for each class."""
    return EVICTION_PROBABILITY_AS_WRITTEN.run(spark, data_root, result_root)
