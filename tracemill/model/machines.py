"""Capacity, state and outages of machines, derived from machine_events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.clock import clamp_to_trace_start, has_event_time
from tracemill.functions.columns import is_event_type
from tracemill.operators.groups import KeyGroups, key_by_key
from tracemill.operators.running import (
    RunningColumn,
    next_row,
    latest,
    group_aggregate,
    previous_row,
)
from tracemill.schema import ADD, MACHINE_KEY, REMOVE

ON = "on"
MAINTENANCE = "maintenance"
RETIRED = "retired"


def get_first_capacity(machine_events: DataFrame) -> DataFrame:
    """Return each machine's first reported ``cpus``, regardless of later updates or removal."""
    first_event = F.min(F.struct("time_us", "event_type", "cpus"))
    return (
        machine_events.filter(F.col("cpus").isNotNull())
        .groupBy("machine_id")
        .agg(first_event["cpus"].alias("cpus"))
    )


def compute_mean_capacity(machine_events: DataFrame) -> DataFrame:
    """Return the unweighted mean of the ``cpus`` and ``memory`` reported by each machine."""
    return machine_events.groupBy("machine_id").agg(
        F.avg("cpus").alias("cpus"), F.avg("memory").alias("memory")
    )


def get_machine_history(
    machines: KeyGroups, machine_events: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return each machine's events that have a valid timestamp, deduplicated on ``order_cols``."""
    return machines.colocate(
        machine_events.filter(has_event_time()).select("machine_id", *order_cols)
    ).distinct()


def is_add_or_remove() -> Column:
    """Check whether an event is an ADD or REMOVE, which turns its machine on or off."""
    return is_event_type(ADD, REMOVE)


def latest_add_or_remove() -> RunningColumn:
    """Return the event type of the latest ADD or REMOVE. A machine is considered on unless this is REMOVE."""
    return latest(F.when(is_add_or_remove(), F.col("event_type")))


def build_state_intervals(
    machines: KeyGroups, machine_events: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one interval per distinct event, ending at the machine's next event or the last event overall.

    Intervals are clamped to the trace start. ``state`` is 'on', 'maintenance' if the machine is
    off and later re-added, or 'retired' if it is off permanently. ``extra_cols`` are additional event
    columns to keep; they also break ties in the sort order.
    """
    order_cols = ["time_us", "event_type", *extra_cols]
    last_event_us = (
        machine_events.filter(has_event_time()).agg(F.max("time_us")).scalar()
    )
    events_df = machines.scan(
        get_machine_history(machines, machine_events, order_cols),
        order_cols,
        switch=latest_add_or_remove(),
        next=next_row("time_us"),
        last_add_us=group_aggregate(
            F.max, F.when(is_event_type(ADD), F.col("time_us"))
        ),
    )
    is_off = F.col("switch") == REMOVE
    state = (
        F.when(is_off & (F.col("last_add_us") > F.col("time_us")), MAINTENANCE)
        .when(is_off, RETIRED)
        .otherwise(ON)
    )
    return events_df.select(
        "machine_id",
        *order_cols,
        clamp_to_trace_start("time_us").alias("start_us"),
        clamp_to_trace_start(F.coalesce("next.time_us", last_event_us)).alias("end_us"),
        state.alias("state"),
    )


def build_service_intervals(machine_events: DataFrame) -> DataFrame:
    """Build the intervals, with their ``cpus``, in which a machine of known CPU capacity was on or in maintenance."""
    known_cpus_df = machine_events.filter(F.col("cpus").isNotNull())
    return build_state_intervals(
        KeyGroups.measure(MACHINE_KEY, known_cpus_df), known_cpus_df, "cpus"
    ).filter(F.col("state") != RETIRED)


def build_online_intervals(machines: KeyGroups, machine_events: DataFrame) -> DataFrame:
    """Build the intervals in which each machine was on, from its first event. ``end_us`` is null if open-ended."""
    order_cols = ["time_us", "event_type"]
    history_df = get_machine_history(machines, machine_events, order_cols)
    events_df = machines.scan(
        history_df, order_cols, switch=latest_add_or_remove(), next=next_row("time_us")
    )
    online_df = events_df.filter(~F.col("switch").eqNullSafe(REMOVE))
    return online_df.select(
        "machine_id",
        F.col("time_us").alias("start_us"),
        F.col("next.time_us").alias("end_us"),
    )


@key_by_key
def outages(machines: KeyGroups, machine_events: DataFrame) -> DataFrame:
    """Return intervals from each REMOVE that takes a machine down to the next ADD; ``end_us`` is null if none follows."""
    order_cols = ["time_us", "event_type"]
    add_remove_df = get_machine_history(
        machines, machine_events.filter(is_add_or_remove()), order_cols
    )
    with_previous_df = machines.scan(
        add_remove_df, order_cols, before=previous_row("event_type")
    )
    transitions_df = with_previous_df.filter(
        ~F.col("event_type").eqNullSafe(F.col("before.event_type"))
    )
    removals_df = machines.scan(
        transitions_df, order_cols, next=next_row("time_us")
    ).filter(is_event_type(REMOVE))
    return removals_df.select(
        "machine_id",
        F.col("time_us").alias("start_us"),
        F.col("next.time_us").alias("end_us"),
    )
