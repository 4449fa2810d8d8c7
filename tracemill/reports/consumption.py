"""Resource usage reports: usage by task, user and attempt outcome, and usage compared with requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    has_finite_duration,
    has_positive_duration,
    has_event_time,
    duration_us,
    resource_seconds,
)
from tracemill.functions.statistics import correlation, has_multiple_values
from tracemill.model.demand import get_request_usage_pairs, compute_task_means
from tracemill.model.tasks import TIME_ORDER, is_terminal_event
from tracemill.operators import ranks
from tracemill.operators.asof import asof_join
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import group_aggregate, running_sum
from tracemill.schema import CPU, DISK, MEMORY, TASK_KEY
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log


def task_request_and_usage(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each task's mean requested and used CPU, memory and disk, plus its time-weighted mean CPU usage.

    Only tasks present in both logs are included. Rows are not deduplicated, and a mean over no values is null.
    """
    weight = F.when(
        has_positive_duration() & F.col(CPU.usage).isNotNull(),
        duration_us().cast("double"),
    )
    weighted_cpu = F.try_divide(F.sum(F.col(CPU.usage) * weight), F.sum(weight)).alias(
        "cpu_used_weighted"
    )
    task_means = compute_task_means(
        read_log(spark, data_root, "task_events"),
        read_log(spark, data_root, "task_usage"),
        weighted_cpu,
    )
    resources = {"cpu": CPU, "memory": MEMORY, "disk": DISK}
    return task_means.select(
        *TASK_KEY,
        *(
            F.col(resource.request).alias(f"{name}_requested")
            for name, resource in resources.items()
        ),
        *(
            F.col(resource.usage).alias(f"{name}_used")
            for name, resource in resources.items()
        ),
        "cpu_used_weighted",
    )


def request_usage_correlation(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute Pearson and exact Spearman correlations and a linear fit of usage against requests, per resource.

    Each task contributes one data point: its mean request and mean usage. Ties get their average rank. A
    statistic is null when a constant input makes it undefined.
    """
    task_means = compute_task_means(
        read_log(spark, data_root, "task_events"),
        read_log(spark, data_root, "task_usage"),
    )
    pairs = materialise(get_request_usage_pairs(task_means))
    resource_groups = KeyGroups.measure(["resource"], pairs)
    ranked = pairs
    for value_col in ("requested", "used"):
        value_ranks = ranks.compute_value_ranks(resource_groups, pairs, value_col)
        rank_lookup = value_ranks.select(
            "resource", value_col, ranks.mean_rank().alias(f"{value_col}_rank")
        )
        ranked = KeyGroups.measure(["resource", value_col], pairs).join(
            ranked, rank_lookup
        )
    return ranked.groupBy("resource").agg(
        F.count("*").alias("tasks"),
        F.count_if(F.col("used") > F.col("requested")).alias("over_request"),
        correlation("requested", "used").alias("pearson"),
        correlation("requested_rank", "used_rank").alias("spearman"),
        F.when(
            has_multiple_values("requested"), F.regr_slope("used", "requested")
        ).alias("slope"),
        F.when(
            has_multiple_values("requested"), F.regr_intercept("used", "requested")
        ).alias("intercept"),
    )


def cpu_by_attempt_outcome(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Aggregate CPU time by attempt outcome, showing the work lost to evictions, failures and kills.

    Each usage record is attributed to its task's first terminal event after the record starts. ``end_type``
    is null for attempts still running at the end of the trace.
    """
    usage = read_log(spark, data_root, "task_usage")
    terminal_events = read_log(spark, data_root, "task_events").filter(
        is_terminal_event() & has_event_time()
    )
    valid_usage = usage.filter(has_finite_duration() & F.col(CPU.usage).isNotNull())
    matched = asof_join(
        KeyGroups.measure(TASK_KEY, usage, terminal_events),
        valid_usage.select(*TASK_KEY, "start_us", "end_us", CPU.usage),
        terminal_events.select(*TASK_KEY, *TIME_ORDER),
        "ending",
        at="start_us",
        forward=True,
        strict=True,
        prefer=-F.col("event_type"),
    )
    per_task = matched.groupBy(
        *TASK_KEY, F.col("ending.event_type").alias("end_type")
    ).agg(
        F.count("*").alias("usage_rows"),
        resource_seconds(CPU.usage).alias("cpu_seconds"),
    )
    outcomes = per_task.groupBy("end_type").agg(
        F.sum("usage_rows").alias("usage_rows"),
        F.count("*").alias("tasks"),
        F.sum("cpu_seconds").alias("cpu_seconds"),
    )
    # An unpartitioned window is safe here: there are at most six outcomes.
    return outcomes.withColumn(
        "share",
        F.try_divide("cpu_seconds", F.sum("cpu_seconds").over(Window.partitionBy())),
    )


def user_resource_share(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return CPU and memory time per job owner, with the cumulative CPU share in descending order of CPU time.

    A job's owner is the minimum user hash in its events; jobs without one are grouped under a null user.
    """
    job_events = read_log(spark, data_root, "job_events")
    job_owners = job_events.groupBy("job_id").agg(F.min("user_hash").alias("user_hash"))
    job_usage = (
        read_log(spark, data_root, "task_usage")
        .filter(has_finite_duration())
        .groupBy("job_id")
        .agg(
            resource_seconds(CPU.usage).alias("cpu"),
            resource_seconds(MEMORY.usage).alias("memory"),
        )
    )
    user_usage = (
        job_usage.join(job_owners, "job_id", "left")
        .groupBy("user_hash")
        .agg(
            F.count("*").alias("jobs"),
            F.sum("cpu").alias("cpu_seconds"),
            F.sum("memory").alias("memory_seconds"),
        )
    )
    # All users form a single group, which is split into slices when the job log (an upper bound on the user count) is large.
    ranked = KeyGroups.measure([], job_events).scan(
        user_usage,
        [-F.col("cpu_seconds"), "user_hash"],
        so_far=running_sum("cpu_seconds"),
        total=group_aggregate(F.sum, "cpu_seconds"),
    )
    return ranked.select(
        *user_usage.columns,
        F.try_divide("cpu_seconds", "total").alias("cpu_share"),
        F.try_divide("so_far", "total").alias("cumulative_share"),
    )
