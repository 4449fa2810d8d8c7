"""Deduplication and compaction of the usage log into hourly partitions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import period_index
from tracemill.operators.layout import FilePlan
from tracemill.schema import CPU, HOUR, TASK_KEY
from tracemill.scratch import new_scratch_path
from tracemill.sources.logs import DataRoot, read_log
from tracemill.sources.tables import VersionedTable


def compact_usage_by_hour(
    spark: SparkSession,
    data_root: DataRoot,
    table_path: str | None = None,
    hours: Collection[int] | None = None,
) -> DataFrame:
    """Deduplicate the usage log, write it partitioned by hour and return statistics for each hour written.

    If ``hours`` is given, only those partitions are overwritten and the rest of the table is unchanged.
    """
    table = VersionedTable(
        spark, table_path or new_scratch_path(spark, "usage-by-hour")
    )
    hour_filter = F.lit(True) if hours is None else F.col("hour_no").isin(list(hours))
    usage = (
        read_log(spark, data_root, "task_usage")
        .withColumn("hour_no", period_index("start_us", HOUR))
        .filter(hour_filter)
    )
    file_plan = FilePlan.measure(usage, "hour_no", TASK_KEY)
    compacted = file_plan.distinct()
    if hours is None:
        table.replace(compacted, "hour_no")
    else:
        table.replace_partitions(compacted, "hour_no", hours)

    output_stats = (
        table.read()
        .filter(hour_filter)
        .groupBy("hour_no")
        .agg(
            F.count("*").alias("rows_kept"),
            F.count_distinct(*TASK_KEY).alias("tasks"),
            F.coalesce(F.sum(CPU.usage), F.lit(0.0)).alias("cpu_rate_sum"),
        )
    )
    rows_dropped = F.col("count") - F.col("rows_kept")
    hourly_stats = output_stats.join(file_plan.counts(), "hour_no")
    return hourly_stats.select(
        "hour_no",
        "rows_kept",
        rows_dropped.alias("rows_dropped"),
        "tasks",
        "cpu_rate_sum",
    )
