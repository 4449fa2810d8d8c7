"""Data quality reports: completeness, referential integrity and consistency between logs."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_positive_duration
from tracemill.functions.statistics import percentage, sum_where
from tracemill.model.tasks import attempts
from tracemill.operators.asof import asof_join
from tracemill.operators.groups import KeyGroups
from tracemill.schema import AFTER_TRACE, JOB_KEY, LOG_SCHEMAS, MACHINE_KEY, TASK_KEY
from tracemill.sources.logs import DataRoot, read_log


class ForeignKey(NamedTuple):
    log: str
    columns: tuple[str, ...]
    home_log: str


FOREIGN_KEYS = {
    "task_job": ForeignKey("task_events", JOB_KEY, "job_events"),
    "task_machine": ForeignKey("task_events", MACHINE_KEY, "machine_events"),
    "usage_machine": ForeignKey("task_usage", MACHINE_KEY, "machine_events"),
    "attribute_machine": ForeignKey(
        "machine_attributes", MACHINE_KEY, "machine_events"
    ),
    "usage_task": ForeignKey("task_usage", TASK_KEY, "task_events"),
    "constraint_task": ForeignKey("task_constraints", TASK_KEY, "task_events"),
}


def field_completeness(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the null rate of each field in each log, which shows how many rows an analysis must drop.

    Zeros and empty strings do not count as missing. ``null_pct`` is null for an empty log.
    """
    null_counts = reduce(
        DataFrame.unionByName,
        (_count_nulls(log, read_log(spark, data_root, log)) for log in LOG_SCHEMAS),
    )
    fields = read_log(spark, data_root, "field_catalog").select(
        F.substring_index("file_pattern", "/", 1).alias("table_name"),
        "field_name",
        "mandatory",
    )
    joined = fields.join(null_counts, ["table_name", "field_name"])
    return joined.withColumn(
        "null_pct", percentage(F.col("null_rows"), F.col("total_rows"))
    )


def _count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    """Count nulls in a single pass over the log, returning one row per column."""
    map_entries = ", ".join(
        f"'{column}', count(*) - count(`{column}`)" for column in df.columns
    )
    counts = df.selectExpr(
        "count(*) AS total_rows", f"map({map_entries}) AS null_counts"
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        F.explode("null_counts").alias("field_name", "null_rows"),
    )


def dangling_references(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count rows whose job, task or machine is missing from the parent log, which inner joins silently drop.

    Returns one row per entry in ``FOREIGN_KEYS``, with counts of checked rows, unmatched rows and
    distinct unmatched keys.
    """
    checks = (
        _check_foreign_key(spark, data_root, check_name, foreign_key)
        for check_name, foreign_key in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.unionByName, checks)


def _check_foreign_key(
    spark: SparkSession, data_root: DataRoot, check_name: str, foreign_key: ForeignKey
) -> DataFrame:
    """Count foreign key violations, reducing both sides to one row per key first to avoid join skew."""
    child_counts = (
        read_log(spark, data_root, foreign_key.log)
        .dropna(subset=foreign_key.columns)
        .groupBy(*foreign_key.columns)
        .count()
    )
    parent_keys = (
        read_log(spark, data_root, foreign_key.home_log)
        .select(*foreign_key.columns)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    is_dangling = F.col("known").isNull()
    return child_counts.join(parent_keys, list(foreign_key.columns), "left").agg(
        F.lit(check_name).alias("check_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("checked_rows"),
        sum_where(is_dangling, "count").alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_keys"),
    )


def usage_outside_attempts(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count usage rows that overlap no attempt of the task on that machine, per task and machine.

    A task's attempts never overlap, so only the last one that starts before a measurement ends needs checking.
    """
    events = read_log(spark, data_root, "task_events")
    usage = read_log(spark, data_root, "task_usage")
    task_groups = KeyGroups.measure(TASK_KEY, events, usage)
    interval_cols = [*TASK_KEY, "machine_id", "start_us", "end_us"]
    task_attempts = attempts(task_groups, events).withColumn(
        "end_us", F.coalesce("end_us", F.lit(AFTER_TRACE))
    )
    joined = asof_join(
        task_groups.refined(MACHINE_KEY, events, usage),
        usage.filter(has_positive_duration()).select(*interval_cols),
        task_attempts.filter(
            has_positive_duration() & F.col("machine_id").isNotNull()
        ).select(*interval_cols),
        "run",
        at="end_us",
        changed_at="start_us",
        strict=True,
    )
    unmatched_usage = joined.filter(
        F.col("run").isNull() | (F.col("run.end_us") <= F.col("start_us"))
    )
    return unmatched_usage.groupBy(*TASK_KEY, "machine_id").agg(
        F.count("*").alias("usage_rows"),
        F.min("start_us").alias("first_us"),
        F.max("end_us").alias("last_us"),
    )
