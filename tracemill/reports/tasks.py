"""Task lifecycle reports: events, attempts, scheduling delays, failures and recoveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.clock import has_event_time, period_index
from tracemill.functions.columns import is_event_type
from tracemill.model.tasks import (
    TIME_ORDER,
    TIME_AND_MACHINE_ORDER,
    attempts,
    is_terminal_event,
    starts_or_ends_run,
    get_task_history,
    transitions,
)
from tracemill.operators import ranks
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import next_row, previous_row, running_count
from tracemill.schema import (
    EVICT,
    FAIL,
    FIVE_MINUTES,
    LOST,
    SCHEDULE,
    SUBMIT,
    TASK_KEY,
    TRACE_START,
)
from tracemill.sources.logs import DataRoot, read_log

MIN_CRASH_LOOP_LENGTH = 3

_INTERRUPTION_EVENT_TYPES = (EVICT, FAIL, LOST)
# EVICT, the lowest terminal event code, represents all terminal events.
_QUEUE_STATES = {"pending": SUBMIT, "running": SCHEDULE, "ended": EVICT}


def task_event_history(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each task's events with a sequence number and the time since the previous event.

    Rows are ordered by time, type and machine, and duplicates get their own sequence numbers. ``gap_us``
    is null for events after the end of the trace.
    """
    events = read_log(spark, data_root, "task_events")
    history = KeyGroups.measure(TASK_KEY, events).scan(
        events.select(*TASK_KEY, *TIME_AND_MACHINE_ORDER),
        TIME_AND_MACHINE_ORDER,
        seq=running_count(),
        before=previous_row("time_us"),
    )
    gap = F.when(has_event_time(), F.col("time_us") - F.col("before.time_us"))
    return history.select(
        *TASK_KEY, "seq", *TIME_AND_MACHINE_ORDER, gap.alias("gap_us")
    )


def task_attempts(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each task attempt with its machine, start time, end time and end type.

    An attempt runs from a SCHEDULE to the task's next SCHEDULE or terminal event. Its end is null if it is
    still running, and ``end_type`` SCHEDULE means the terminal event is missing. Duplicate rows count once.
    """
    events = read_log(spark, data_root, "task_events")
    return attempts(KeyGroups.measure(TASK_KEY, events), events)


def task_transition_matrix(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Aggregate transition counts, delays and machine changes for each pair of event types.

    ``share`` is the fraction of all transitions out of ``from_type``. ``moved`` counts transitions whose
    two events reference different machines.
    """
    events = read_log(spark, data_root, "task_events").filter(has_event_time())
    task_transitions = transitions(KeyGroups.measure(TASK_KEY, events), events)
    count = F.count("*")
    return task_transitions.groupBy("from_type", "to_type").agg(
        count.alias("transitions"),
        (count / F.sum(count).over(Window.partitionBy("from_type"))).alias("share"),
        F.avg("delay_us").alias("mean_gap_us"),
        F.max("delay_us").alias("max_gap_us"),
        F.count_if("moved").alias("moved"),
    )


def scheduling_delay(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute submit-to-schedule delay statistics by priority, with exact percentiles.

    A delay is measured for each SUBMIT within the trace that is directly followed by a SCHEDULE, including
    resubmissions. Duplicate rows count once.
    """
    events = read_log(spark, data_root, "task_events").filter(
        F.col("event_type").between(SUBMIT, LOST)
    )
    task_groups = KeyGroups.measure(TASK_KEY, events)
    history = task_groups.scan(
        get_task_history(task_groups, events, TIME_ORDER, ["priority"]),
        TIME_ORDER,
        next=next_row(*TIME_ORDER),
    )
    is_submission = is_event_type(SUBMIT) & (F.col("time_us") >= TRACE_START)
    delays = history.filter(is_submission & (F.col("next.event_type") == SCHEDULE))
    delays = delays.select(
        "priority", (F.col("next.time_us") - F.col("time_us")).alias("wait_us")
    )
    priority_groups = KeyGroups.measure(["priority"], events.filter(is_submission))
    return (
        ranks.compute_value_ranks(priority_groups, delays, "wait_us")
        .groupBy("priority")
        .agg(
            F.sum("copies").alias("waits"),
            ranks.mean("wait_us").alias("mean_us"),
            *(
                ranks.percentile("wait_us", percent).alias(f"p{percent}_us")
                for percent in (50, 95, 99)
            ),
            F.max("wait_us").alias("max_us"),
        )
    )


def pending_queue_timeline(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count pending, running and ended tasks at five-minute ticks.

    Each event moves its task from one state count to another at the next tick, so the timeline is a
    running sum of deltas and needs no join between tasks and ticks.
    """
    events = read_log(spark, data_root, "task_events").filter(has_event_time())
    state_events = events.filter(F.col("event_type").between(SUBMIT, LOST))
    states = state_events.select(
        *TASK_KEY, "time_us", F.least("event_type", F.lit(EVICT)).alias("state")
    )
    state_changes = KeyGroups.measure(TASK_KEY, state_events).scan(
        states, ["time_us", "state"], before=previous_row("state")
    )

    first_tick = TRACE_START // FIVE_MINUTES
    next_tick = F.greatest(
        period_index(F.col("time_us") - 1, FIVE_MINUTES) + 1, F.lit(first_tick)
    )
    delta_exprs = [
        _net_arrivals(code).alias(name) for name, code in _QUEUE_STATES.items()
    ]
    deltas = state_changes.groupBy(next_tick.alias("tick")).agg(*delta_exprs)
    last_tick_df = events.agg(
        period_index(F.max("time_us"), FIVE_MINUTES).alias("tick")
    ).filter(F.col("tick") >= first_tick)
    ticks = last_tick_df.select(
        F.explode(F.sequence(F.lit(first_tick), "tick")).alias("tick")
    )

    # The unpartitioned window processes only 288 ticks per day, regardless of the task count.
    running_totals = [
        F.sum(name).over(Window.orderBy("tick")).alias(name) for name in _QUEUE_STATES
    ]
    return (
        ticks.join(deltas, "tick", "left")
        .fillna(0)
        .select((F.col("tick") * FIVE_MINUTES).alias("tick_us"), *running_totals)
    )


def _net_arrivals(state: int) -> Column:
    return F.count_if(F.col("state") == state) - F.count_if(
        F.col("before.state") == state
    )


def crash_loops(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find streaks of at least three task failures with no other terminal event in between.

    ``machines`` distinguishes a task that fails on any machine from one that is repeatedly scheduled on a
    faulty machine. FAIL rows with the same timestamp count as one failure.
    """
    terminal_events = read_log(spark, data_root, "task_events").filter(
        is_terminal_event()
    )
    task_groups = KeyGroups.measure(TASK_KEY, terminal_events)
    is_failure = is_event_type(FAIL)
    history = task_groups.scan(
        get_task_history(task_groups, terminal_events, TIME_AND_MACHINE_ORDER),
        TIME_AND_MACHINE_ORDER,
        streak=running_count(~is_failure),
        before=previous_row(*TIME_ORDER),
    )
    is_distinct_event = ~F.struct(*TIME_ORDER).eqNullSafe(F.col("before"))
    streaks = (
        history.filter(is_failure)
        .groupBy(*TASK_KEY, "streak")
        .agg(
            F.min("time_us").alias("first_us"),
            F.max("time_us").alias("last_us"),
            F.count_if(is_distinct_event).alias("failures"),
            F.count_distinct("machine_id").alias("machines"),
        )
    )
    return streaks.filter(F.col("failures") >= MIN_CRASH_LOOP_LENGTH).drop("streak")


def recovery_by_cause(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Summarize recovery delays and recurrences after EVICT, FAIL and LOST events, by cause and outcome.

    The outcome of an interruption is 'same_machine' or 'other_machine' if it is directly followed by a
    SCHEDULE, otherwise 'none'. ``relapses`` counts the new attempts that end with the same cause.
    """
    events = read_log(spark, data_root, "task_events").filter(
        starts_or_ends_run() & F.col("machine_id").isNotNull()
    )
    task_groups = KeyGroups.measure(TASK_KEY, events)
    history = task_groups.scan(
        get_task_history(task_groups, events, TIME_AND_MACHINE_ORDER),
        TIME_AND_MACHINE_ORDER,
        before=previous_row(*TIME_AND_MACHINE_ORDER),
        next=next_row("event_type"),
    )
    # Detect recoveries on the SCHEDULE row, which carries both the interruption and the next terminal event.
    is_recovery = is_event_type(SCHEDULE) & F.col("before.event_type").isin(
        *_INTERRUPTION_EVENT_TYPES
    )
    is_unrecovered = is_event_type(*_INTERRUPTION_EVENT_TYPES) & ~F.col(
        "next.event_type"
    ).eqNullSafe(SCHEDULE)
    is_same_machine = F.col("machine_id") == F.col("before.machine_id")
    interruptions = history.filter(is_recovery | is_unrecovered).select(
        F.when(is_unrecovered, F.col("event_type"))
        .otherwise(F.col("before.event_type"))
        .alias("cause"),
        F.when(is_unrecovered, "none")
        .when(is_same_machine, "same_machine")
        .otherwise("other_machine")
        .alias("outcome"),
        F.when(is_recovery, F.col("time_us") - F.col("before.time_us")).alias(
            "delay_us"
        ),
        (is_recovery & (F.col("next.event_type") == F.col("before.event_type"))).alias(
            "relapsed"
        ),
    )
    cause_groups = KeyGroups.measure(
        [], events.filter(is_event_type(*_INTERRUPTION_EVENT_TYPES))
    ).within("cause", "outcome")
    ranked_delays = ranks.compute_value_ranks(
        cause_groups,
        interruptions,
        "delay_us",
        F.count_if("relapsed").alias("relapses"),
    )
    return ranked_delays.groupBy("cause", "outcome").agg(
        F.sum("copies").alias("interruptions"),
        ranks.mean("delay_us").alias("mean_delay_us"),
        ranks.percentile("delay_us", 50).alias("median_delay_us"),
        F.sum("relapses").alias("relapses"),
    )
