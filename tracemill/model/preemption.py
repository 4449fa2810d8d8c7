"""Infer which task preempted each evicted task from placements, since the log does not record it.

Joining each eviction to all nearby placements would be quadratic on a busy machine. Instead each
placement is replicated once per lower priority that was evicted shortly before it, and each eviction
checks only the earliest candidates for its own priority.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.clock import has_event_time, period_index
from tracemill.functions.columns import is_event_type
from tracemill.model.tasks import filter_events_with_machine
from tracemill.operators.groups import KeyGroups, key_by_key
from tracemill.operators.running import latest, previous_row
from tracemill.schema import EVICT, MACHINE_KEY, SCHEDULE, SECOND, TASK_KEY

MAX_PREEMPTION_LAG = 5 * SECOND

_PLACEMENT_COLUMNS = ("time_us", "by_job_id", "by_task_index", "by_priority")


def find_preemptions(task_events: DataFrame) -> DataFrame:
    """Match evictions with the earliest placement of another, higher-priority task on their machine.

    The placement must occur at most ``MAX_PREEMPTION_LAG`` later; ties are broken by the lowest task key.
    The ``by_`` columns describe the placement. Unmatched evictions are dropped.
    """
    events = filter_events_with_machine(task_events, SCHEDULE, EVICT).filter(
        has_event_time()
    )
    return _match_evictions_to_placements(
        KeyGroups.measure(MACHINE_KEY, events), events
    )


@key_by_key
def _match_evictions_to_placements(
    machines: KeyGroups, task_events: DataFrame
) -> DataFrame:
    evictions = _deduplicate_events(machines, task_events, EVICT)
    candidates = _expand_placements_by_priority(
        machines, _deduplicate_events(machines, task_events, SCHEDULE), evictions
    )

    # In descending time order, the last placement seen is the earliest candidate. It may belong to the
    # evicted task itself, so also track a fallback: the next placement of a different task.
    priority_groups = machines.within("priority")
    is_eviction = F.col("by_job_id").isNull()
    descending_order = [
        -F.col("time_us"),
        is_eviction,
        -F.col("by_job_id"),
        -F.col("by_task_index"),
    ]
    candidates = priority_groups.scan(
        candidates, descending_order, behind=previous_row(*_PLACEMENT_COLUMNS)
    )
    matched = priority_groups.scan(
        evictions.unionByName(candidates, allowMissingColumns=True),
        descending_order,
        head=latest(F.when(~is_eviction, F.struct(*_PLACEMENT_COLUMNS))),
        runner_up=latest(
            F.when(~_places("behind", "by_job_id", "by_task_index"), F.col("behind"))
        ),
    )
    preemptor = F.when(_places("head", *TASK_KEY), F.col("runner_up")).otherwise(
        F.col("head")
    )
    lag = preemptor["time_us"] - F.col("time_us")
    return matched.filter(is_eviction & (lag <= MAX_PREEMPTION_LAG)).select(
        *evictions.columns,
        *(preemptor[column].alias(column) for column in _PLACEMENT_COLUMNS[1:]),
        lag.alias("lag_us"),
    )


def _deduplicate_events(
    machines: KeyGroups, task_events: DataFrame, event_type: int
) -> DataFrame:
    dedup_keys = [*TASK_KEY, "time_us", "machine_id"]
    events = task_events.filter(is_event_type(event_type)).select(
        *dedup_keys, "priority"
    )
    return (
        machines.colocate(events)
        .groupBy(*dedup_keys)
        .agg(F.max("priority").alias("priority"))
    )


def _expand_placements_by_priority(
    machines: KeyGroups, placements: DataFrame, evictions: DataFrame
) -> DataFrame:
    """Replicate each placement per lower ``priority`` evicted on its machine in the same or previous period."""
    period = period_index("time_us", MAX_PREEMPTION_LAG)
    eviction_periods = evictions.select(
        "machine_id", "priority", F.explode(F.array(period, period + 1)).alias("period")
    )
    prefixed = placements.withColumnsRenamed(
        {column: f"by_{column}" for column in (*TASK_KEY, "priority")}
    )
    candidates = machines.within("period").join(
        prefixed.withColumn("period", period), eviction_periods.distinct()
    )
    return candidates.filter(F.col("by_priority") > F.col("priority")).drop("period")


def _places(placement_col: str, job_col: str, task_col: str) -> Column:
    """Return whether the placement in the struct ``placement_col`` belongs to the given task."""
    return (F.col(f"{placement_col}.by_job_id") == F.col(job_col)) & (
        F.col(f"{placement_col}.by_task_index") == F.col(task_col)
    )
