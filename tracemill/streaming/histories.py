"""Streaming tables that depend on event order, where a late event can change earlier results.

These tables need the full event history of each key. It is stored in a table rather than in one state
store entry per key, which would grow too large for a hot key. Each micro-batch reads only the affected
buckets and recomputes results only for the keys it contains.
"""

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracemill.functions.clock import clamp_to_trace_start, has_event_time
from tracemill.functions.statistics import sum_where
from tracemill.model.machines import outages
from tracemill.model.tasks import (
    TIME_AND_MACHINE_ORDER,
    filter_events_with_machine,
    find_recoveries,
    filter_recovery_events,
)
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import merge_intervals
from tracemill.schema import EVICT, FIVE_MINUTES, MACHINE_KEY, TASK_KEY
from tracemill.sources.keyed import BucketedTable, KeyedTable
from tracemill.sources.logs import DataRoot
from tracemill.streaming.live import LiveTable, for_each_batch

MAX_BURST_GAP = FIVE_MINUTES
MIN_BURST_SIZE = 3


class DerivedTable(LiveTable):
    """Table with any number of result rows per key, all recomputed when an event for that key arrives."""

    keys: ClassVar[tuple[str, ...]]

    @cached_property
    def history(self) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.path}/history", self.keys)

    @cached_property
    def results(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/results", self.keys)

    @abstractmethod
    def relevant(self, events: DataFrame) -> DataFrame:
        """Filter to the events that should be stored in the history table."""

    @abstractmethod
    def derive(self, groups: KeyGroups, history: DataFrame) -> DataFrame:
        """Compute results from each key's full history. Must tolerate duplicate rows, as a batch may be retried."""

    def apply(self, batch: DataFrame) -> None:
        history = self.history.read(self.history.append(batch.distinct()))
        groups = KeyGroups.measure(self.keys, history)
        batch_keys = batch.select(*self.keys).distinct()
        self.results.upsert(
            self.derive(groups, groups.join(history, batch_keys, "left_semi")),
            cleared=batch_keys,
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            self.relevant(events).writeStream, lambda batch, _: self.apply(batch)
        )

    def read(self) -> DataFrame:
        return self.results.read()


class FailureRecovery(DerivedTable):
    """Each task failure paired with the scheduling event that immediately follows it."""

    inputs = {"task_events": (*TASK_KEY, *TIME_AND_MACHINE_ORDER)}
    keys = TASK_KEY

    def relevant(self, events: DataFrame) -> DataFrame:
        return filter_recovery_events(events)

    def derive(self, groups: KeyGroups, history: DataFrame) -> DataFrame:
        return find_recoveries(groups, history)


class MachineState(DerivedTable):
    """Each machine's latest state and capacity, with the count and total duration of its completed outages."""

    inputs = {"machine_events": ("machine_id", "time_us", "event_type", "cpus")}
    keys = MACHINE_KEY

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.filter(has_event_time())

    def derive(self, groups: KeyGroups, history: DataFrame) -> DataFrame:
        last_capacity = F.max(
            F.when(F.col("cpus").isNotNull(), F.struct("time_us", "event_type", "cpus"))
        )
        latest = history.groupBy("machine_id").agg(
            F.max("time_us").alias("last_us"), last_capacity["cpus"].alias("cpus")
        )
        has_ended = F.col("end_us").isNotNull()
        downtime = (
            outages(groups, history)
            .groupBy("machine_id")
            .agg(
                F.bool_and(has_ended).alias("is_on"),
                F.count_if(has_ended).alias("outages"),
                sum_where(
                    has_ended,
                    clamp_to_trace_start("end_us") - clamp_to_trace_start("start_us"),
                ).alias("maintenance_us"),
            )
        )
        return latest.join(downtime, "machine_id", "left").fillna(
            {"is_on": True, "outages": 0, "maintenance_us": 0}
        )


class EvictionBursts(DerivedTable):
    """Bursts of at least three evictions on a machine, each within five minutes of the previous one."""

    inputs = {"task_events": (*TASK_KEY, *TIME_AND_MACHINE_ORDER)}
    keys = MACHINE_KEY

    def relevant(self, events: DataFrame) -> DataFrame:
        return (
            filter_events_with_machine(events, EVICT)
            .filter(has_event_time())
            .drop("event_type")
        )

    def derive(self, groups: KeyGroups, history: DataFrame) -> DataFrame:
        intervals = (
            groups.colocate(history)
            .distinct()
            .selectExpr("*", "time_us AS start_us", "time_us AS end_us")
        )
        counts = F.count("*").alias("evictions"), F.count_distinct("job_id").alias(
            "jobs"
        )
        bursts = merge_intervals(
            groups, intervals, *counts, max_gap=MAX_BURST_GAP
        ).filter(F.col("evictions") >= MIN_BURST_SIZE)
        return bursts.withColumnsRenamed({"start_us": "first_us", "end_us": "last_us"})


def stream_failure_recovery(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream task events into failure/reschedule pairs, updating them as late events arrive."""
    return FailureRecovery(spark, table_path).backfill(data_root, state_partitions)


def stream_machine_state(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream machine events into a table of each machine's state, capacity and maintenance time."""
    return MachineState(spark, table_path).backfill(data_root, state_partitions)


def stream_eviction_bursts(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream task events into eviction bursts per machine. A late eviction may merge two bursts."""
    return EvictionBursts(spark, table_path).backfill(data_root, state_partitions)
