"""Upserts of delivered task events, which may include duplicates and corrections, into the stored log."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.clock import period_index
from tracemill.operators.layout import FilePlan
from tracemill.schema import HOUR, LOG_SCHEMAS, TASK_KEY
from tracemill.scratch import materialise, new_scratch_path
from tracemill.sources.catalog import Catalog
from tracemill.sources.landing import deduplicate_shard_deliveries
from tracemill.sources.lines import parse_valid_lines
from tracemill.sources.logs import DataRoot, read_log
from tracemill.sources.tables import VersionedTable

EVENT_KEY_COLUMNS = (*TASK_KEY, "time_us", "event_type")

# Hours wrap around a fixed number of slots, so outlier timestamps cannot create unbounded partitions.
_HOUR_SLOTS = 24 * 7 * 6


class TaskEventStore:
    """Deduplicated task events, partitioned by hour slot so that a merge rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def create(self, task_events: DataFrame) -> None:
        self.table.replace(
            _plan_output_files(
                _to_storage_schema(task_events, delivered=False)
            ).distinct(),
            "hour_slot",
        )

    def merge(self, task_events: DataFrame) -> None:
        """Atomically upsert the delivered rows, replacing all stored rows with the same event key."""
        updates = materialise(
            _to_storage_schema(task_events, delivered=True).distinct()
        )
        affected_slots = [
            row.hour_slot for row in updates.select("hour_slot").distinct().collect()
        ]
        existing = self.table.read().filter(F.col("hour_slot").isin(affected_slots))
        combined = updates.withColumn("_is_new", F.lit(True)).unionByName(
            existing.withColumn("_is_new", F.lit(False))
        )
        merged = _plan_output_files(combined).lay_out(
            _upsert_by_window, _upsert_by_join
        )
        self.table.replace_partitions(
            merged.drop("_is_new"), "hour_slot", affected_slots
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("hour_slot")


def _to_storage_schema(task_events: DataFrame, delivered: bool) -> DataFrame:
    metadata_columns = {
        "delivered": F.lit(delivered),
        "hour_slot": period_index("time_us", HOUR) % _HOUR_SLOTS,
    }
    return task_events.select(*LOG_SCHEMAS["task_events"]).withColumns(metadata_columns)


def _plan_output_files(rows: DataFrame) -> FilePlan:
    """Plan one file per small partition and several per large one, colocating rows with the same event key."""
    return FilePlan.measure(rows, "hour_slot", EVENT_KEY_COLUMNS)


def _upsert_by_window(rows: DataFrame, event: list[str]) -> DataFrame:
    """Return the new rows plus stored rows with no matching new row. Keys containing a null never match."""
    has_complete_key = reduce(and_, map(F.isnotnull, EVENT_KEY_COLUMNS))
    is_replaced = (
        ~F.col("_is_new")
        & F.bool_or("_is_new").over(Window.partitionBy(*event))
        & has_complete_key
    )
    return (
        rows.withColumn("_is_replaced", is_replaced)
        .filter(~F.col("_is_replaced"))
        .drop("_is_replaced")
    )


def _upsert_by_join(rows: DataFrame) -> DataFrame:
    """Return the same rows as ``_upsert_by_window`` using an anti join, which lets Spark split skewed event keys."""
    updates = rows.filter("_is_new")
    existing = rows.filter(~F.col("_is_new"))
    return updates.unionByName(
        existing.join(updates, list(EVENT_KEY_COLUMNS), "left_anti")
    )


def merge_delivered_task_events(
    spark: SparkSession, data_root: DataRoot, table_path: str | None = None
) -> DataFrame:
    """Upsert delivered task events into the stored log: insert new events, apply corrections and drop duplicates.

    If the table does not exist, it is initialised from task_events. ``delivered`` flags rows that came from shards.
    """
    store = TaskEventStore(spark, table_path or new_scratch_path(spark, "task-events"))
    if not store.table.exists():
        store.create(read_log(spark, data_root, "task_events"))
    layout = Catalog.read(spark, data_root).layout("task_events")
    store.merge(
        parse_valid_lines(
            deduplicate_shard_deliveries(
                read_log(spark, data_root, "shard_lines"), layout
            ),
            layout,
        )
    )
    return store.read()
