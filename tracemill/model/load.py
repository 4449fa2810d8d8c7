"""Machine load over time, derived from overlapping task usage measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.clock import has_finite_duration, duration_us
from tracemill.model.machines import compute_mean_capacity
from tracemill.model.tasks import filter_events_with_machine
from tracemill.operators.curves import build_step_curve
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import split_into_periods
from tracemill.schema import (
    CPU,
    EVICT,
    FIVE_MINUTES,
    MACHINE_KEY,
    MACHINE_RESOURCES,
    MEMORY,
    Resource,
)

UTILISATION_BANDS = 10


def build_load_segments(
    groups: KeyGroups,
    task_usage: DataFrame,
    resources: Sequence[Resource] = MACHINE_RESOURCES,
    events: DataFrame | None = None,
) -> DataFrame:
    """Build the load step curve per group and resource. ``events`` are passed to ``build_step_curve`` as its points."""
    return build_step_curve(
        groups,
        task_usage,
        {resource.name: resource.usage for resource in resources},
        events,
    )


def with_capacity(
    machines: KeyGroups, segments: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Add the machine's mean ``capacity`` for the segment's resource, and the segment's ``utilisation``.

    Both are null if the capacity is unknown. ``utilisation`` is also null if the capacity is 0.
    """
    capacity = F.when(F.col("resource") == CPU.name, F.col(CPU.capacity)).otherwise(
        F.col(MEMORY.capacity)
    )
    joined_df = machines.join(
        segments, compute_mean_capacity(machine_events), "left"
    ).withColumn("capacity", capacity)
    return joined_df.select(
        *segments.columns,
        "capacity",
        F.try_divide("level", "capacity").alias("utilisation")
    )


def compute_utilisation_with_evictions(
    machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame
) -> tuple[KeyGroups, DataFrame]:
    """Return load segments for machines with positive capacity, split at the EVICT events counted in ``points``.

    The machine groups are also returned so that callers can reuse them for further per-machine operations.
    """
    evictions_df = filter_events_with_machine(task_events, EVICT)
    machines = KeyGroups.measure(MACHINE_KEY, task_usage, evictions_df)
    segments_df = with_capacity(
        machines,
        build_load_segments(machines, task_usage, events=evictions_df),
        machine_events,
    )
    return machines, segments_df.filter(F.col("capacity") > 0)


def utilisation_band(load_col: str, capacity_col: str) -> Column:
    """Bucket the load into 10% bands of a positive capacity. Band 10 covers machines at or above capacity."""
    scaled_utilisation = (
        UTILISATION_BANDS * F.greatest(load_col, F.lit(0)) / F.col(capacity_col)
    )
    return F.floor(F.least(scaled_utilisation, F.lit(UTILISATION_BANDS))).cast("int")


def split_usage_into_windows(task_usage: DataFrame) -> DataFrame:
    """Split measurements of finite duration into five-minute windows, indexed by ``window_no``."""
    return split_into_periods(
        task_usage.filter(has_finite_duration()), FIVE_MINUTES, "window_no"
    )


def mean_window_load(usage_col: str, width: Column | int = FIVE_MINUTES) -> Column:
    """Aggregate the intervals within a window into its time-weighted mean load. Null usage counts as 0."""
    return F.coalesce(F.sum(F.col(usage_col) * duration_us()) / width, F.lit(0.0))
