"""Machine CPU capacity distribution and CPU time lost to downtime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import clamp_to_trace_start, duration_us
from tracemill.functions.columns import is_event_type
from tracemill.functions.statistics import percentage, sum_where
from tracemill.model.machines import (
    MAINTENANCE,
    get_first_capacity,
    is_add_or_remove,
    build_service_intervals,
)
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import next_row, latest, running_count
from tracemill.plans.analysis import Analysis
from tracemill.schema import MACHINE_KEY, REMOVE, TRACE_START, UPDATE
from tracemill.sources.logs import DataRoot

_EVENT_ORDER = ("time_us", "event_type", "cpus")


def cpu_distribution(machine_events: DataFrame) -> DataFrame:
    """Count machines per CPU capacity, using each machine's first reported capacity."""
    return (
        get_first_capacity(machine_events)
        .groupBy("cpus")
        .agg(F.count("*").alias("machines"))
    )


def power_lost_pct() -> Column:
    """Aggregate service intervals to the percentage of CPU time spent in maintenance."""
    cpu_time = F.col("cpus") * duration_us()
    return percentage(
        sum_where(F.col("state") == MAINTENANCE, cpu_time), F.sum(cpu_time)
    ).alias("power_lost_pct")


def power_lost(machine_events: DataFrame) -> DataFrame:
    """Compute the percentage of CPU time lost to machines that went offline and later came back online.

    A machine that never comes back is treated as retired, so its remaining time is neither lost nor available.
    """
    return build_service_intervals(machine_events).agg(power_lost_pct())


def power_lost_as_written(machine_events: DataFrame) -> DataFrame:
    """Compute the legacy downtime metric: each epoch's downtime fraction, weighted by CPUs but not duration."""
    observed_us = F.col("off_us") + F.col("on_us")
    epochs = compute_downtime_epochs(machine_events).filter(observed_us != 0)
    lost_cpus = F.sum(F.col("cpus") * F.try_divide("off_us", observed_us))
    return epochs.agg(percentage(lost_cpus, F.sum("cpus")).alias("power_lost_pct"))


def compute_downtime_epochs(machine_events: DataFrame) -> DataFrame:
    """Compute uptime and downtime between each machine's capacity updates, using the legacy rules.

    Every machine is assumed online from the trace start, and any event before the trace start other than
    a REMOVE marks it online. All histories end at the second event of the last machine to appear, so another
    machine's final interval can have a negative duration. If that event does not exist, the result is empty.
    """
    capacity_events = machine_events.filter(F.col("cpus").isNotNull())
    machine_groups = KeyGroups.measure(MACHINE_KEY, capacity_events)
    is_before_trace = F.col("time_us") < TRACE_START
    is_epoch_start = is_event_type(UPDATE) & ~is_before_trace
    events = machine_groups.scan(
        capacity_events.select("machine_id", *_EVENT_ORDER),
        _EVENT_ORDER,
        position=running_count(),
        epoch_no=running_count(is_epoch_start),
        is_off=latest(
            F.when(is_before_trace | is_add_or_remove(), is_event_type(REMOVE))
        ),
        next=next_row("time_us"),
    )
    is_first = F.col("position") == 1
    first_seen_order = F.struct(*_EVENT_ORDER, -F.col("machine_id"))
    cutoff_us = (
        events.filter(is_first).agg(F.max_by("next.time_us", first_seen_order)).scalar()
    )

    start = clamp_to_trace_start("time_us")
    end = F.when(F.col("next").isNull(), cutoff_us).otherwise(
        clamp_to_trace_start("next.time_us")
    )
    before_first = F.struct(
        F.lit(0).alias("epoch_no"),
        F.lit(False).alias("is_off"),
        (start - TRACE_START).alias("us"),
    )
    after_event = F.struct(
        "epoch_no", F.coalesce("is_off", F.lit(False)).alias("is_off"), "us"
    )
    intervals = events.withColumn("us", end - start).select(
        "machine_id",
        F.when(is_first | is_epoch_start, F.col("cpus")).alias("cpus"),
        F.inline(
            F.when(is_first, F.array(before_first, after_event)).otherwise(
                F.array(after_event)
            )
        ),
    )
    return (
        intervals.filter(cutoff_us.isNotNull())
        .groupBy("machine_id", "epoch_no")
        .agg(
            F.max("cpus").alias("cpus"),
            sum_where(~F.col("is_off"), "us").alias("on_us"),
            sum_where(F.col("is_off"), "us").alias("off_us"),
        )
    )


CPU_DISTRIBUTION = Analysis(
    "q1_cpu_distribution", cpu_distribution, ("machine_events",)
)
POWER_LOST = Analysis("q2_power_lost", power_lost, ("machine_events",))
POWER_LOST_AS_WRITTEN = Analysis(
    "q2_power_lost_as_written", power_lost_as_written, ("machine_events",)
)


def run_cpu_distribution(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the number of machines per CPU capacity."""
    return CPU_DISTRIBUTION.run(spark, data_root, result_root)


def run_power_lost(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the percentage of CPU time lost to maintenance."""
    return POWER_LOST.run(spark, data_root, result_root)


def run_power_lost_as_written(
    spark: SparkSession, data_root: DataRoot, result_root: str | None = None
) -> DataFrame:
    """Store and return the legacy downtime metric, which does not weight epochs by duration."""
    return POWER_LOST_AS_WRITTEN.run(spark, data_root, result_root)
