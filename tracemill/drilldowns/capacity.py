"""Drilldowns for the capacity and downtime metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_positive_duration, has_event_time, duration_us
from tracemill.model.machines import (
    get_first_capacity,
    compute_mean_capacity,
    build_service_intervals,
    build_state_intervals,
)
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import running_count
from tracemill.plans.capacity import compute_downtime_epochs, power_lost_pct
from tracemill.schema import MACHINE_KEY
from tracemill.sources.logs import DataRoot, read_log


def first_machine_capacity(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each machine's first CPU capacity, as used in the capacity distribution."""
    return get_first_capacity(read_log(spark, data_root, "machine_events"))


def mean_machine_capacity(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each machine's mean capacity, the denominator of its utilisation."""
    return compute_mean_capacity(read_log(spark, data_root, "machine_events"))


def last_machine_event(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the latest machine event with a known timestamp, which ends every machine's state history."""
    events = read_log(spark, data_root, "machine_events").filter(has_event_time())
    latest_event = events.agg(
        F.max(F.struct("time_us", "machine_id", "event_type")).alias("event")
    )
    return latest_event.dropna().select("event.*")


def machine_event_history(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each machine's events with sequence numbers in the sort order used by the analyses."""
    events = read_log(spark, data_root, "machine_events")
    order_by = ["time_us", "event_type", "cpus", "memory"]
    history = KeyGroups.measure(MACHINE_KEY, events).scan(
        events.select("machine_id", *order_by), order_by, seq=running_count()
    )
    return history.select("machine_id", "seq", *order_by)


def machine_state_spans(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the intervals between each machine's events with their state: on, maintenance or retired."""
    events = read_log(spark, data_root, "machine_events")
    intervals = build_state_intervals(
        KeyGroups.measure(MACHINE_KEY, events), events
    ).filter(has_positive_duration())
    return intervals.select(
        "machine_id", "start_us", "end_us", duration_us().alias("duration_us"), "state"
    )


def machine_downtime_epochs(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the epochs averaged by the legacy downtime metric. Durations may be negative."""
    return compute_downtime_epochs(read_log(spark, data_root, "machine_events"))


def machine_power_lost(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the percentage of CPU time that each machine lost to maintenance."""
    return (
        build_service_intervals(read_log(spark, data_root, "machine_events"))
        .groupBy("machine_id")
        .agg(power_lost_pct())
    )
