"""Tables built on streaming aggregations. Each micro-batch upserts only the groups that changed."""

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracemill.functions.clock import (
    has_finite_duration,
    has_event_time,
    period_start,
    resource_seconds,
)
from tracemill.functions.columns import is_event_type
from tracemill.functions.statistics import has_multiple_values
from tracemill.model.demand import get_request_usage_pairs
from tracemill.plans.classes import with_eviction_probability
from tracemill.plans.requests import request_bucket
from tracemill.schema import CPU, EVICT, FIVE_MINUTES, RESOURCES, TASK_KEY
from tracemill.sources.keyed import BUCKET_COLUMN, KeyedTable
from tracemill.sources.logs import DataRoot
from tracemill.streaming.live import LiveTable, for_each_batch

_SLIDES_PER_WINDOW = 3


class AggregatedTable(LiveTable):
    """A table with one row per value of ``keys``, upserted whenever the stream updates that group."""

    keys: ClassVar[tuple[str, ...]]

    @cached_property
    def groups(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/groups", self.keys)

    @abstractmethod
    def aggregate(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming aggregation, grouped by ``keys``."""

    def store(self, updates_df: DataFrame, _batch_id: int) -> None:
        self.groups.upsert(updates_df)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            self.aggregate(*streams).writeStream.outputMode("update"), self.store
        )

    def read(self) -> DataFrame:
        return self.groups.read()


class BucketedSummaryTable(AggregatedTable):
    """A small report over many groups, stored as per-bucket subtotals. A batch recomputes only affected buckets."""

    @cached_property
    def subtotals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/subtotals", ["part"])

    @abstractmethod
    def subtotal(self, groups_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for each ``part`` (bucket) of the groups."""

    @abstractmethod
    def total(self, subtotals_df: DataFrame) -> DataFrame:
        """Combine the subtotals of all parts into the final report."""

    def store(self, updates_df: DataFrame, _batch_id: int) -> None:
        affected_df = self.groups.with_bucket(
            self.groups.read(self.groups.upsert(updates_df))
        )
        self.subtotals.upsert(
            self.subtotal(affected_df.withColumnRenamed(BUCKET_COLUMN, "part"))
        )

    def read(self) -> DataFrame:
        return self.total(self.subtotals.read())


class EventCounts(AggregatedTable):
    """Task event counts per five-minute tumbling window, scheduling class and event type."""

    inputs = {"task_events": ("time_us", "scheduling_class", "event_type")}
    keys = ("window_start_us", "scheduling_class", "event_type")

    def aggregate(self, task_events: DataFrame) -> DataFrame:
        windowed_df = task_events.filter(has_event_time()).withColumn(
            "window_start_us", period_start("time_us", FIVE_MINUTES)
        )
        return windowed_df.groupBy(*self.keys).agg(F.count("*").alias("n"))


class MachineLoad(AggregatedTable):
    """CPU time per machine in 15-minute windows that slide by five minutes. Rows are assigned by start time."""

    inputs = {"task_usage": ("machine_id", "start_us", "end_us", CPU.usage)}
    keys = ("machine_id", "window_start_us")

    def aggregate(self, task_usage: DataFrame) -> DataFrame:
        latest_start = period_start("start_us", FIVE_MINUTES)
        window_starts = F.array(
            [latest_start - slide * FIVE_MINUTES for slide in range(_SLIDES_PER_WINDOW)]
        )
        return (
            task_usage.filter(has_finite_duration() & F.col(CPU.usage).isNotNull())
            .withColumn("window_start_us", F.explode(window_starts))
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("usage_rows"),
                resource_seconds(CPU.usage).alias("cpu_seconds"),
                F.max(CPU.usage).alias("max_cpu_rate"),
            )
        )


class UsagePerRequest(BucketedSummaryTable):
    """Usage per request bucket, derived from per-task means maintained by the stream.

    Old input is never reprocessed, and a task whose mean request changes simply moves to another request bucket.
    """

    inputs = {
        "task_events": (*TASK_KEY, *(resource.request for resource in RESOURCES)),
        "task_usage": (*TASK_KEY, *(resource.usage for resource in RESOURCES)),
    }
    keys = TASK_KEY

    def aggregate(self, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
        combined_df = task_events.unionByName(task_usage, allowMissingColumns=True)
        return combined_df.groupBy(*TASK_KEY).agg(
            *(
                F.avg(column).alias(column)
                for column in combined_df.drop(*TASK_KEY).columns
            )
        )

    def subtotal(self, groups_df: DataFrame) -> DataFrame:
        pairs_df = get_request_usage_pairs(groups_df, "part").withColumn(
            "requested", request_bucket()
        )
        moments = (
            F.count("*").alias("tasks"),
            F.avg("used").alias("mean"),
            F.var_pop("used").alias("variance"),
        )
        return pairs_df.groupBy("part", "resource", "requested").agg(*moments)

    def total(self, subtotals_df: DataFrame) -> DataFrame:
        # The window has one row per part. Total variance is the within-part plus the between-part variance.
        window = Window.partitionBy("resource", "requested")
        weighted_mean = F.sum(F.col("tasks") * F.col("mean")).over(window) / F.sum(
            "tasks"
        ).over(window)
        mean_sq_deviation = (
            F.col("variance") + (F.col("mean") - F.col("mean_used")) ** 2
        )
        variance = F.sum(F.col("tasks") * mean_sq_deviation) / F.sum("tasks")
        stddev = F.when(
            has_multiple_values("mean") | (F.max("variance") > 0), F.sqrt(variance)
        ).otherwise(0.0)
        with_mean_df = subtotals_df.withColumn("mean_used", weighted_mean)
        return with_mean_df.groupBy("resource", "requested", "mean_used").agg(
            stddev.alias("std_used")
        )


class EvictionProbability(BucketedSummaryTable):
    """The fraction of tasks evicted per scheduling class."""

    inputs = {"task_events": (*TASK_KEY, "scheduling_class", "event_type")}
    keys = (*TASK_KEY, "scheduling_class")

    def aggregate(self, task_events: DataFrame) -> DataFrame:
        filtered_df = task_events.filter(F.col("scheduling_class").isNotNull())
        return filtered_df.groupBy(*self.keys).agg(
            F.bool_or(is_event_type(EVICT)).alias("was_evicted")
        )

    def subtotal(self, groups_df: DataFrame) -> DataFrame:
        counts = F.count_if("was_evicted").alias("evicted"), F.count("*").alias("total")
        return groups_df.groupBy("part", "scheduling_class").agg(*counts)

    def total(self, subtotals_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("evicted", "total"))
        return with_eviction_probability(
            subtotals_df.groupBy("scheduling_class").agg(*sums)
        )


def stream_event_counts(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream task events into counts per five-minute window, scheduling class and event type."""
    return EventCounts(spark, table_path).backfill(data_root, state_partitions)


def stream_machine_load(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the usage log into CPU consumption per machine over a 15-minute sliding window."""
    return MachineLoad(spark, table_path).backfill(data_root, state_partitions)


def stream_usage_per_request(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream events and usage into the usage-per-request report."""
    return UsagePerRequest(spark, table_path).backfill(data_root, state_partitions)


def stream_eviction_probability(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream task events into the fraction of tasks evicted per scheduling class."""
    return EvictionProbability(spark, table_path).backfill(data_root, state_partitions)
