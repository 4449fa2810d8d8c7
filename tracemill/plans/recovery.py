"""Rescheduling delay and machine migration rate of failed tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.statistics import percentage
from tracemill.model.tasks import machine_id_sort_key, find_recoveries, transitions
from tracemill.operators.groups import KeyGroups
from tracemill.plans.analysis import Analysis
from tracemill.schema import TASK_KEY
from tracemill.sources.logs import DataRoot

# The legacy recovery metric is defined only for these task indexes.
_AS_WRITTEN_TASK_INDEXES = (1, 3)


def failure_recovery(task_events: DataFrame) -> DataFrame:
    """Return a one-row summary of the delays between a FAIL and the SCHEDULE that directly follows it."""
    return _summarise_transitions(
        find_recoveries(KeyGroups.measure(TASK_KEY, task_events), task_events)
    )


def failure_recovery_as_written(task_events: DataFrame) -> DataFrame:
    """Compute the legacy recovery metric over all event type transitions of tasks with index 1 or 3."""
    events = task_events.filter(
        F.col("machine_id").isNotNull()
        & F.col("task_index").isin(*_AS_WRITTEN_TASK_INDEXES)
    )
    return _summarise_transitions(
        transitions(KeyGroups.measure(TASK_KEY, events), events, machine_id_sort_key())
    )


def duration_statistics(duration: Column | str) -> list[Column]:
    """Return aggregates for the count, mean, population standard deviation, minimum and maximum of a duration."""
    return [
        F.count(duration).alias("n"),
        F.avg(duration).alias("mean_us"),
        F.stddev_pop(duration).alias("std_us"),
        F.min(duration).alias("min_us"),
        F.max(duration).alias("max_us"),
    ]


def migration_statistics() -> list[Column]:
    """Return aggregates for the count and percentage of transitions that changed machine."""
    moved_count = F.count_if("moved")
    return [
        moved_count.alias("moved"),
        percentage(moved_count, F.count("*")).alias("moved_pct"),
    ]


def _summarise_transitions(transitions_df: DataFrame) -> DataFrame:
    return transitions_df.agg(*duration_statistics("delay_us"), *migration_statistics())


FAILURE_RECOVERY = Analysis("q8_failure_recovery", failure_recovery, ("task_events",))
FAILURE_RECOVERY_AS_WRITTEN = Analysis(
    "q8_failure_recovery_as_written", failure_recovery_as_written, ("task_events",)
)


def run_failure_recovery(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the rescheduling delay and migration statistics of failed tasks."""
    return FAILURE_RECOVERY.run(spark, data_root, result_root)


def run_failure_recovery_as_written(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the legacy recovery metric, which covers all event type transitions."""
    return FAILURE_RECOVERY_AS_WRITTEN.run(spark, data_root, result_root)
