"""Task histories, attempts and recoveries, derived from task_events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.clock import has_event_time
from tracemill.functions.columns import is_event_type
from tracemill.operators.groups import KeyGroups, key_by_key
from tracemill.operators.running import next_row, running_count
from tracemill.schema import EVICT, FAIL, LOST, SCHEDULE, TASK_KEY

TIME_ORDER = ("time_us", "event_type")
TIME_AND_MACHINE_ORDER = ("time_us", "event_type", "machine_id")

# Sentinel for a null machine id used as a key, so that those rows can be detected and split like any hot key.
UNKNOWN_MACHINE = -1


def is_terminal_event() -> Column:
    """Return whether an event ends a run: EVICT, FAIL, FINISH, KILL or LOST."""
    return F.col("event_type").between(EVICT, LOST)


def starts_or_ends_run() -> Column:
    return F.col("event_type").between(SCHEDULE, LOST)


def filter_events_with_machine(task_events: DataFrame, *event_types: int) -> DataFrame:
    """Return events of the given types with a non-null ``machine_id``."""
    return task_events.filter(
        is_event_type(*event_types) & F.col("machine_id").isNotNull()
    )


def deduplicate_events_with_machine(
    task_events: DataFrame, event_type: int
) -> DataFrame:
    """Return the distinct (task, time, machine) rows for events of one type with a non-null ``machine_id``."""
    return (
        filter_events_with_machine(task_events, event_type)
        .select(*TASK_KEY, "time_us", "machine_id")
        .distinct()
    )


def get_task_history(
    tasks: KeyGroups,
    task_events: DataFrame,
    order: Sequence[str],
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return each task's timestamped events, deduplicated on the ``order`` columns.

    If duplicates differ on a column in ``greatest``, the maximum value is kept.
    """
    events = tasks.colocate(
        task_events.filter(has_event_time()).select(*TASK_KEY, *order, *greatest)
    )
    if not greatest:
        return events.distinct()
    return events.groupBy(*TASK_KEY, *order).agg(
        *(F.max(column).alias(column) for column in greatest)
    )


@key_by_key
def attempts(
    tasks: KeyGroups,
    task_events: DataFrame,
    order: Sequence[str] = TIME_AND_MACHINE_ORDER,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return one run per SCHEDULE, numbered by ``attempt_no`` and ending at the task's next start or terminal event.

    ``end_us`` and ``end_type`` are null for a run that is still open; an ``end_type`` of SCHEDULE means
    that the terminal event is missing. See ``get_task_history`` for ``order`` and ``greatest``.
    """
    is_start = is_event_type(SCHEDULE)
    events = get_task_history(
        tasks, task_events.filter(starts_or_ends_run()), order, greatest
    )
    scanned = tasks.scan(
        events, order, attempt_no=running_count(is_start), next=next_row(*TIME_ORDER)
    )
    return scanned.filter(is_start).select(
        *TASK_KEY,
        "attempt_no",
        *(column for column in (*order, *greatest) if column not in TIME_ORDER),
        F.col("time_us").alias("start_us"),
        F.col("next.time_us").alias("end_us"),
        F.col("next.event_type").alias("end_type"),
    )


def close_open_attempts(runs: DataFrame, task_events: DataFrame) -> DataFrame:
    """Fill null ``end_us`` values with the time of the last start or terminal event in the whole log."""
    last_event_us = (
        task_events.filter(starts_or_ends_run() & has_event_time())
        .agg(F.max("time_us"))
        .scalar()
    )
    return runs.withColumn("end_us", F.coalesce("end_us", last_event_us))


def transitions(
    tasks: KeyGroups, task_events: DataFrame, machine_order: Column | str = "machine_id"
) -> DataFrame:
    """Return each pair of consecutive task events that differ in type, with the delay between them.

    Events are ordered by time, type and then ``machine_order``. ``moved`` is null unless both have
    a ``machine_id``. Duplicate rows sort next to each other and so add no transition.
    """
    events = task_events.select(*TASK_KEY, *TIME_AND_MACHINE_ORDER)
    pairs = tasks.scan(
        events, [*TIME_ORDER, machine_order], next=next_row(*TIME_AND_MACHINE_ORDER)
    )
    return pairs.filter(F.col("event_type") != F.col("next.event_type")).select(
        *TASK_KEY,
        "time_us",
        F.col("event_type").alias("from_type"),
        F.col("next.event_type").alias("to_type"),
        (F.col("next.time_us") - F.col("time_us")).alias("delay_us"),
        F.col("machine_id").alias("from_machine_id"),
        F.col("next.machine_id").alias("to_machine_id"),
        (F.col("machine_id") != F.col("next.machine_id")).alias("moved"),
    )


def machine_id_sort_key() -> Column:
    """Return the tie-breaker for simultaneous events in recovery metrics: the machine id as a string."""
    return F.col("machine_id").cast("string")


def filter_recovery_events(task_events: DataFrame) -> DataFrame:
    """Return timestamped SCHEDULE and FAIL events with a non-null ``machine_id``."""
    return (
        filter_events_with_machine(task_events, SCHEDULE, FAIL)
        .filter(has_event_time())
        .select(*TASK_KEY, *TIME_AND_MACHINE_ORDER)
    )


def find_recoveries(tasks: KeyGroups, task_events: DataFrame) -> DataFrame:
    """Return each FAIL that is directly followed by a SCHEDULE. Only the last of consecutive FAILs is kept."""
    task_transitions = transitions(
        tasks, filter_recovery_events(task_events), machine_id_sort_key()
    )
    recoveries = task_transitions.filter(F.col("from_type") == FAIL)
    return recoveries.drop("from_type", "to_type").withColumnRenamed(
        "time_us", "fail_us"
    )
