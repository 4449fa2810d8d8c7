"""Current-state tables, upserted from batches of changes that may be late or duplicated."""

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracemill.functions.clock import has_event_time
from tracemill.model.attributes import ATTRIBUTE_KEY, get_latest_changes
from tracemill.schema import LOG_SCHEMAS, TASK_KEY
from tracemill.scratch import materialise, short_lived_tables
from tracemill.sources.keyed import KeyedTable
from tracemill.sources.logs import DataRoot
from tracemill.streaming.live import LiveTable, for_each_batch


class StateTable(LiveTable):
    """Table with one row per key. Batches can be passed directly to ``apply`` or streamed from an inbox."""

    keys: ClassVar[tuple[str, ...]]

    @cached_property
    def states(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/states", self.keys)

    @abstractmethod
    def as_states(self, changes: DataFrame) -> DataFrame:
        """Convert each change to the state row it would produce on its own."""

    @abstractmethod
    def merge(self, states: DataFrame) -> DataFrame:
        """Reduce to one state row per key. The result must not depend on row order or duplicates."""

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, reading only the affected buckets and writing only the affected rows."""
        with short_lived_tables():
            updates = materialise(self.merge(self.as_states(changes)))
            if self.states.exists():
                existing = self.states.read(self.states.buckets_of(updates)).join(
                    updates, list(self.keys), "left_semi"
                )
                updates = self.merge(existing.unionByName(updates))
            self.states.upsert(updates)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        return for_each_batch(changes.writeStream, lambda batch, _: self.apply(batch))

    def read(self) -> DataFrame:
        return self.states.read()


class TaskStates(StateTable):
    """Each task's first event time and latest event. A late-arriving older event never overwrites a newer one."""

    inputs = {
        "task_events": (*TASK_KEY, "time_us", "event_type", "machine_id", "priority")
    }
    keys = TASK_KEY

    def as_states(self, changes: DataFrame) -> DataFrame:
        return changes.filter(has_event_time()).withColumns(
            {"first_us": F.col("time_us"), "last_us": F.col("time_us")}
        )

    def merge(self, states: DataFrame) -> DataFrame:
        latest_event = F.max(
            F.struct("last_us", "event_type", "machine_id", "priority")
        )
        merged = states.groupBy(*TASK_KEY).agg(
            F.min("first_us").alias("first_us"), latest_event.alias("event")
        )
        return merged.select(*TASK_KEY, "first_us", "event.*")


class MachineAttributes(StateTable):
    """Current machine attributes. Deletes are kept as tombstones, so an older change cannot undo them."""

    inputs = {"machine_attributes": tuple(LOG_SCHEMAS["machine_attributes"])}
    keys = ATTRIBUTE_KEY

    def as_states(self, changes: DataFrame) -> DataFrame:
        return changes

    def merge(self, states: DataFrame) -> DataFrame:
        return get_latest_changes(states)

    def read(self) -> DataFrame:
        current = super().read().filter(~F.col("attribute_deleted"))
        return current.select(
            *ATTRIBUTE_KEY, "attribute_value", F.col("time_us").alias("changed_us")
        )


def upsert_task_state(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert task events, in micro-batches, into a table of each task's latest state."""
    return TaskStates(spark, table_path).backfill(data_root, state_partitions)


def upsert_machine_attributes(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert attribute changes, in micro-batches, into a table of current machine attributes."""
    return MachineAttributes(spark, table_path).backfill(data_root, state_partitions)
