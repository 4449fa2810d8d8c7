"""Models that predict run eviction and job failure from features known at start time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_event_time
from tracemill.functions.columns import is_event_type
from tracemill.learning.linear import (
    MAX_ITERATIONS,
    is_held_out_job,
    predict_probability,
    add_job_weights,
)
from tracemill.model.tasks import (
    TIME_ORDER,
    UNKNOWN_MACHINE,
    is_terminal_event,
    starts_or_ends_run,
    get_task_history,
)
from tracemill.operators.asof import asof_join
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import next_row, previous_row, running_count
from tracemill.schema import (
    CPU,
    EVICT,
    FAIL,
    JOB_KEY,
    MACHINE_KEY,
    MEMORY,
    SCHEDULE,
    SUBMIT,
    TASK_KEY,
    TRACE_START,
)
from tracemill.sources.logs import DataRoot, read_log

_PLACEMENT_COLUMNS = (
    "machine_id",
    "priority",
    "scheduling_class",
    "user_hash",
    CPU.request,
    MEMORY.request,
)


def learn_eviction_risk(
    spark: SparkSession,
    data_root: DataRoot,
    hashed_features: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a model to predict the probability that a run is evicted, given its placement and task history.

    Features are the SCHEDULE event's fields, the task's earlier terminal events and the machine's capacity at the time.
    """
    run_events = read_log(spark, data_root, "task_events").filter(starts_or_ends_run())
    placements = run_events.filter(is_event_type(SCHEDULE)).fillna(
        {"machine_id": UNKNOWN_MACHINE}
    )
    runs = _get_completed_runs(run_events).fillna({"machine_id": UNKNOWN_MACHINE})

    capacity_events = read_log(spark, data_root, "machine_events").filter(
        F.col("cpus").isNotNull()
    )
    machine_groups = KeyGroups.measure(MACHINE_KEY, placements, capacity_events)
    capacities = capacity_events.select("machine_id", "time_us", "cpus")
    runs_with_capacity = asof_join(
        machine_groups, runs, capacities, "size", strict=True, prefer=F.col("cpus")
    )
    examples = runs_with_capacity.select(
        *TASK_KEY,
        *_PLACEMENT_COLUMNS,
        F.col("time_us").alias("start_us"),
        is_held_out_job().alias("held_out"),
        (F.col("next.event_type") == EVICT).cast("double").alias("label"),
        (F.col("time_us") < TRACE_START).alias("predates_trace"),
        F.col("before.event_type").alias("last_ending"),
        F.log1p("evictions").alias("earlier_evictions"),
        "size.cpus",
    )
    predictions = predict_probability(
        add_job_weights(KeyGroups.measure(JOB_KEY, placements), examples),
        categories=[
            "priority",
            "scheduling_class",
            "user_hash",
            "last_ending",
            "predates_trace",
        ],
        numbers=[CPU.request, MEMORY.request, "earlier_evictions", "cpus"],
        hashed_features=hashed_features,
        max_iterations=max_iterations,
    )
    return predictions.selectExpr(
        *TASK_KEY, "start_us", "held_out", "label = 1 AS evicted", "prediction AS risk"
    )


def _get_completed_runs(task_events: DataFrame) -> DataFrame:
    """Return SCHEDULE events that have a ``next`` event.

    Each row also has the previous event (``before``) and the task's running count of ``evictions``.
    """
    task_groups = KeyGroups.measure(TASK_KEY, task_events)
    events = task_groups.scan(
        get_task_history(task_groups, task_events, TIME_ORDER, _PLACEMENT_COLUMNS),
        TIME_ORDER,
        before=previous_row("event_type"),
        next=next_row("event_type"),
        evictions=running_count(is_event_type(EVICT)),
    )
    return events.filter(is_event_type(SCHEDULE) & F.col("next").isNotNull())


def learn_job_failure(
    spark: SparkSession,
    data_root: DataRoot,
    hashed_features: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a model to predict job failure from the first submission's user, logical name and scheduling class."""
    feature_cols = ["user_hash", "logical_job_name", "scheduling_class"]
    # Nulls sort lowest, so submissions with the same timestamp are resolved in favour of non-null fields.
    first_submission = F.max(
        F.when(is_event_type(SUBMIT), F.struct(-F.col("time_us"), *feature_cols))
    )
    last_terminal = F.max(F.when(is_terminal_event(), F.struct(*TIME_ORDER)))
    events = read_log(spark, data_root, "job_events").filter(has_event_time())
    jobs = (
        events.groupBy("job_id")
        .agg(first_submission.alias("submission"), last_terminal.alias("ending"))
        .dropna()
    )
    examples = jobs.select(
        "job_id",
        *(f"submission.{name}" for name in feature_cols),
        is_held_out_job().alias("held_out"),
        (F.col("ending.event_type") == FAIL).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    predictions = predict_probability(
        examples, feature_cols, [], hashed_features, max_iterations
    )
    return predictions.selectExpr(
        "job_id", "held_out", "label = 1 AS failed", "prediction AS risk"
    )
