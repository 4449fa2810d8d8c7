"""Job-level reports: summaries, recurring job drift, stragglers and rightsizing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    has_finite_duration,
    has_event_time,
    resource_seconds,
)
from tracemill.functions.columns import is_event_type, stack_labelled_rows
from tracemill.functions.statistics import sum_where
from tracemill.model.tasks import TIME_ORDER, is_terminal_event
from tracemill.operators import ranks
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import (
    latest,
    group_aggregate,
    previous_row,
    running_count,
    running_sum,
)
from tracemill.schema import (
    CPU,
    EVICT,
    FAIL,
    FINISH,
    JOB_KEY,
    RESOURCES,
    SCHEDULE,
    SUBMIT,
    TASK_KEY,
    TRACE_START,
)
from tracemill.sources.logs import DataRoot, read_log

MIN_RUNS_FOR_STRAGGLERS = 5
STRAGGLER_FACTOR = 2


def job_summary(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return one row per job in any log, with its submit time, last terminal event, counts and CPU time.

    The counts cover tasks, machines, evictions and failures. Evictions and failures are deduplicated by task
    and timestamp, but usage records are not. A job missing from a log gets null times or zero counts for it.
    """
    last_terminal_event = F.max(
        F.when(has_event_time() & is_terminal_event(), F.struct(*TIME_ORDER))
    )
    job_lifecycle = (
        read_log(spark, data_root, "job_events")
        .groupBy("job_id")
        .agg(
            F.min(F.when(has_event_time(), _when_event_type("time_us", SUBMIT))).alias(
                "submit_us"
            ),
            last_terminal_event["time_us"].alias("end_us"),
            last_terminal_event["event_type"].alias("end_type"),
        )
    )
    count_exprs = {
        "tasks": F.count_distinct("task_index"),
        "machines": F.expr(
            f"count(DISTINCT machine_id) FILTER (WHERE event_type = {SCHEDULE})"
        ),
        "evictions": F.expr(
            f"count(DISTINCT task_index, time_us) FILTER (WHERE event_type = {EVICT})"
        ),
        "failures": F.expr(
            f"count(DISTINCT task_index, time_us) FILTER (WHERE event_type = {FAIL})"
        ),
    }
    # Null out values that no count uses, so partial aggregation collapses most of a task's rows before the shuffle.
    masked_events = read_log(spark, data_root, "task_events").withColumns(
        {
            "machine_id": _when_event_type("machine_id", SCHEDULE),
            "time_us": _when_event_type("time_us", EVICT, FAIL),
        }
    )
    job_counts = masked_events.groupBy("job_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    job_cpu_seconds = _sum_cpu_seconds(read_log(spark, data_root, "task_usage"))
    return (
        job_lifecycle.join(job_counts, "job_id", "full")
        .join(job_cpu_seconds, "job_id", "full")
        .fillna(0, [*count_exprs, "cpu_seconds"])
    )


def recurring_job_drift(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compare each rerun of a recurring job with its earlier runs to detect growth in CPU time.

    Jobs sharing a logical name are runs of one recurring job, ordered by their first SUBMIT; only runs with
    usage records are included. ``growth`` is a run's CPU time divided by the mean of the earlier runs.
    """
    submissions = read_log(spark, data_root, "job_events").filter(
        is_event_type(SUBMIT) & has_event_time()
    )
    named_submissions = submissions.filter(F.col("logical_job_name").isNotNull())
    first_submission = F.min(
        F.struct(F.col("time_us").alias("submit_us"), "logical_job_name")
    )
    jobs = (
        named_submissions.groupBy("job_id")
        .agg(first_submission.alias("first"))
        .select("job_id", "first.*")
    )
    runs = jobs.join(
        _sum_cpu_seconds(read_log(spark, data_root, "task_usage")), "job_id"
    )

    logical_job_groups = KeyGroups.measure(["logical_job_name"], named_submissions)
    order_cols = ["submit_us", "job_id"]
    runs = logical_job_groups.scan(
        runs, order_cols, run_no=running_count(), total=running_sum("cpu_seconds")
    )
    reruns = logical_job_groups.scan(
        runs, order_cols, before=previous_row("submit_us", "run_no", "total")
    ).dropna(subset="before")
    return reruns.select(
        "logical_job_name",
        "run_no",
        "job_id",
        (F.col("submit_us") - F.col("before.submit_us")).alias("gap_us"),
        "cpu_seconds",
        F.try_divide(
            "cpu_seconds", F.col("before.total") / F.col("before.run_no")
        ).alias("growth"),
    )


def _sum_cpu_seconds(task_usage: DataFrame) -> DataFrame:
    cpu_seconds = resource_seconds(F.when(has_finite_duration(), F.col(CPU.usage)))
    return task_usage.groupBy("job_id").agg(cpu_seconds.alias("cpu_seconds"))


def _when_event_type(column: str, *event_types: int) -> Column:
    return F.when(is_event_type(*event_types), F.col(column))


def job_stragglers(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find tasks whose successful attempt took more than twice the median for their job.

    An attempt runs from the last SCHEDULE before the task's first FINISH to that FINISH. Jobs with fewer
    than five such attempts are excluded.
    """
    task_events = read_log(spark, data_root, "task_events").filter(
        has_event_time() & is_event_type(SCHEDULE, FINISH)
    )
    is_finish = is_event_type(FINISH)
    task_history = KeyGroups.measure(TASK_KEY, task_events).scan(
        task_events.select(*TASK_KEY, *TIME_ORDER),
        TIME_ORDER,
        placed_us=latest(_when_event_type("time_us", SCHEDULE)),
        finishes=running_count(is_finish),
    )
    finished_attempts = task_history.filter(
        is_finish & (F.col("finishes") == 1) & (F.col("placed_us") >= TRACE_START)
    )
    finished_attempts = finished_attempts.select(
        *TASK_KEY, (F.col("time_us") - F.col("placed_us")).alias("run_us")
    )

    # Stragglers are always in the upper half of their job's durations, and the median is the minimum of that half.
    job_groups = KeyGroups.measure(JOB_KEY, task_events.filter(is_finish))
    ranked = job_groups.scan(
        finished_attempts,
        ["run_us"],
        position=running_count(),
        runs=group_aggregate(F.sum, F.lit(1)),
    )
    upper_half = ranked.filter(
        (F.col("runs") >= MIN_RUNS_FOR_STRAGGLERS)
        & (F.col("position") * 2 >= F.col("runs"))
    )
    with_median = job_groups.totals(upper_half, median_us=F.min("run_us"))
    is_straggler = F.col("run_us") > F.try_multiply(
        "median_us", F.lit(STRAGGLER_FACTOR)
    )
    return with_median.filter(is_straggler).select(*TASK_KEY, "run_us", "median_us")


def job_rightsizing(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compare each job's maximum request per resource with the exact 95th percentile and peak of its usage.

    Each usage record is one sample, regardless of duration. ``slack`` is how much the request could shrink
    and still cover 95% of the samples; it is negative for an under-provisioned job.
    """
    events = read_log(spark, data_root, "task_events")
    max_requests = events.groupBy("job_id").agg(
        *(F.max(r.request).alias(r.name) for r in RESOURCES)
    )
    usage = read_log(spark, data_root, "task_usage")
    job_groups = KeyGroups.measure(JOB_KEY, usage)
    samples = job_groups.colocate(usage.select("job_id", *(r.usage for r in RESOURCES)))
    samples = samples.select(
        "job_id",
        stack_labelled_rows("resource", {r.name: {"used": r.usage} for r in RESOURCES}),
    )
    usage_ranks = ranks.compute_value_ranks(
        job_groups.within("resource"), samples.filter(F.col("used").isNotNull()), "used"
    )
    request = F.coalesce(
        *(F.when(F.col("resource") == r.name, F.col(r.name)) for r in RESOURCES)
    )
    usage_stats = (
        job_groups.join(usage_ranks, max_requests)
        .withColumn("requested", request)
        .filter(F.col("requested").isNotNull())
        .groupBy("job_id", "resource", "requested")
        .agg(
            F.sum("copies").alias("samples"),
            ranks.percentile("used", 95).alias("p95_used"),
            F.max("used").alias("peak_used"),
            sum_where(F.col("used") > F.col("requested"), "copies").alias(
                "samples_over"
            ),
        )
    )
    return usage_stats.withColumn("slack", F.col("requested") - F.col("p95_used"))
