"""Append-only streaming tables. Duplicate rows are pre-aggregated before the shuffle."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracemill.functions.clock import has_event_time, period_index
from tracemill.model.tasks import filter_events_with_machine
from tracemill.operators.copies import replicate_rows
from tracemill.operators.groups import KeyGroups
from tracemill.schema import CPU, EVICT, HOUR, LOG_SCHEMAS, MEMORY, MINUTE, TASK_KEY
from tracemill.sources.keyed import BucketedTable
from tracemill.sources.logs import DataRoot
from tracemill.streaming.live import LiveTable, for_each_batch

LOOKBACK_WINDOW = 10 * MINUTE

# Hash hours into a fixed number of buckets so that outlier timestamps cannot create unbounded partitions.
_HOUR_BUCKETS = 4096


class AppendOnlyTable(LiveTable):
    """A table that appends each micro-batch exactly once, even if the batch is retried."""

    @cached_property
    def rows(self) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.path}/rows")

    def read(self) -> DataFrame:
        return self.rows.read()


class DistinctTaskEvents(AppendOnlyTable):
    """Deduplicated task events, regardless of how often or how late an event is redelivered."""

    inputs = {"task_events": tuple(LOG_SCHEMAS["task_events"])}

    def writer(self, task_events: DataFrame) -> DataStreamWriter:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream, current_timestamp
        # is the batch timestamp, even on a retry, so an event is new if and only if all its copies share one timestamp.
        grouped_events = task_events.withColumn(
            "arrived", F.current_timestamp()
        ).groupBy(*task_events.columns)
        flagged_df = grouped_events.agg(
            (F.min("arrived") == F.max("arrived")).alias("is_new")
        )
        return for_each_batch(
            flagged_df.filter("is_new").drop("is_new").writeStream.outputMode("update"),
            self.rows.append,
        )


class UsageBeforeEviction(AppendOnlyTable):
    """Evictions joined with the task's usage on the same machine during the preceding ten minutes.

    Both sides are stored with duplicate counts and bucketed by hour, and each batch is joined with only the hours
    it affects. A stream-stream join could not pre-aggregate duplicates, so a heavily duplicated row would cause skew.
    """

    inputs = {
        "task_events": (*TASK_KEY, "machine_id", "time_us", "event_type", CPU.request),
        "task_usage": (*TASK_KEY, "machine_id", "start_us", CPU.usage, MEMORY.usage),
    }

    @cached_property
    def seen(self) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.path}/seen", ["hour_no"], _HOUR_BUCKETS
        )

    def writer(self, task_events: DataFrame, task_usage: DataFrame) -> DataStreamWriter:
        evictions_df = (
            filter_events_with_machine(task_events, EVICT)
            .filter(has_event_time())
            .withColumnRenamed("time_us", "evict_us")
        )
        combined_df = evictions_df.drop("event_type").unionByName(
            task_usage, allowMissingColumns=True
        )
        return for_each_batch(combined_df.writeStream, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Adding the period to the join key spreads long-running tasks across partitions and limits matches to nearby rows.
        period = period_index(F.coalesce("evict_us", "start_us"), LOOKBACK_WINDOW)
        periods = F.when(F.col("evict_us").isNull(), F.array(period)).otherwise(
            F.array(period - 1, period)
        )
        counts_df = (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .withColumn("period", F.explode(periods))
        )
        keyed_df = counts_df.withColumns(
            {
                "hour_no": period_index("period", HOUR // LOOKBACK_WINDOW),
                "batch": F.lit(batch_id),
            }
        )
        candidates_df = self.seen.read(self.seen.append(keyed_df, batch_id))

        join_keys = [*TASK_KEY, "machine_id", "period"]
        event_metadata = F.struct("count", "batch")
        evictions_df = candidates_df.dropna(subset="evict_us").select(
            *join_keys, "evict_us", CPU.request, event_metadata.alias("event")
        )
        usage_df = candidates_df.dropna(subset="start_us").select(
            *join_keys, "start_us", CPU.usage, MEMORY.usage, "count", "batch"
        )
        joined_df = (
            KeyGroups.measure(join_keys, candidates_df)
            .join(usage_df, evictions_df)
            .filter((F.col("evict_us") - F.col("start_us")).between(0, LOOKBACK_WINDOW))
            .filter(F.greatest("batch", "event.batch") == batch_id)
            .withColumn("copies", F.col("count") * F.col("event.count"))
            .select(
                *TASK_KEY,
                "machine_id",
                "evict_us",
                CPU.request,
                "start_us",
                CPU.usage,
                MEMORY.usage,
                "copies",
            )
        )
        self.rows.append(replicate_rows(joined_df, "copies"), batch_id)


def stream_dedup_task_events(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream task events into a deduplicated table."""
    return DistinctTaskEvents(spark, table_path).backfill(data_root, state_partitions)


def stream_usage_before_eviction(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream events and usage, joining each eviction with the task's usage from the preceding ten minutes."""
    return UsageBeforeEviction(spark, table_path).backfill(data_root, state_partitions)
