"""Drilldowns for the failure recovery metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_event_time, period_index
from tracemill.model.tasks import find_recoveries, filter_recovery_events, transitions
from tracemill.operators.groups import KeyGroups
from tracemill.plans.recovery import duration_statistics, migration_statistics
from tracemill.schema import HOUR, TASK_KEY
from tracemill.sources.logs import DataRoot, read_log


def placements_and_failures(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the SCHEDULE and FAIL rows used to match failures to recoveries."""
    return filter_recovery_events(read_log(spark, data_root, "task_events"))


def task_transitions(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each task's event type transitions, with the elapsed time and whether the machine changed."""
    events = read_log(spark, data_root, "task_events").filter(has_event_time())
    return transitions(KeyGroups.measure(TASK_KEY, events), events)


def recovery_delay_by_hour(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of recovery delays by hour of failure."""
    by_hour = _load_recoveries(spark, data_root).groupBy(
        period_index("fail_us", HOUR).alias("hour_no")
    )
    return by_hour.agg(*duration_statistics("delay_us"))


def moves_by_machine(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count recoveries and migrations to another machine, grouped by the machine where the task failed."""
    by_machine = _load_recoveries(spark, data_root).groupBy(
        F.col("from_machine_id").alias("machine_id")
    )
    return by_machine.agg(F.count("*").alias("n"), *migration_statistics())


def _load_recoveries(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    events = read_log(spark, data_root, "task_events")
    return find_recoveries(KeyGroups.measure(TASK_KEY, events), events)
