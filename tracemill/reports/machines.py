"""Machine reports: configurations, capacity over time, downtime and attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    has_positive_duration,
    has_event_time,
    duration_us,
    resource_seconds,
)
from tracemill.functions.columns import is_event_type
from tracemill.functions.statistics import sum_where
from tracemill.model.attributes import (
    ATTRIBUTE_KEY,
    value_after_change,
    deduplicate_changes,
)
from tracemill.model.machines import (
    MAINTENANCE,
    ON,
    RETIRED,
    latest_add_or_remove,
    get_machine_history,
    outages,
    build_service_intervals,
    build_state_intervals,
)
from tracemill.model.tasks import (
    deduplicate_events_with_machine,
    filter_events_with_machine,
)
from tracemill.operators.curves import with_levels_at_points
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import count_points_in_intervals, split_into_periods
from tracemill.operators.running import next_row, latest, previous_row, running_count
from tracemill.plans.capacity import power_lost_pct
from tracemill.schema import EVICT, HOUR, MACHINE_KEY, REMOVE, UPDATE
from tracemill.sources.logs import DataRoot, read_log


def machine_shape_rollup(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Roll up machine counts and capacity by platform, CPU and memory size.

    Each machine is counted once, using its first event with non-null CPU and memory. ``depth`` is the
    number of grouping columns in a row, which distinguishes subtotals from machines with a null platform.
    """
    capacity_events = read_log(spark, data_root, "machine_events").filter(
        "cpus IS NOT NULL AND memory IS NOT NULL"
    )
    first_event = F.min(
        F.struct("time_us", "event_type", "cpus", "memory", "platform_id")
    )
    shape_cols = ["platform_id", "cpus", "memory"]
    totals = (
        capacity_events.groupBy("machine_id")
        .agg(first_event.alias("event"))
        .select("event.*")
        .rollup(*shape_cols)
        .agg(
            (len(shape_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("machines"),
            F.sum("cpus").alias("total_cpus"),
            F.sum("memory").alias("total_memory"),
        )
    )
    return totals.select("depth", *shape_cols, "machines", "total_cpus", "total_memory")


def machine_state_durations(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the time each machine spent online, in maintenance and retired. Availability excludes retired time.

    A machine is observed from its first event, clamped to the trace start, until the last machine event
    in the log. Downtime counts as maintenance if the machine comes back online and as retirement otherwise.
    """
    events = read_log(spark, data_root, "machine_events")
    intervals = build_state_intervals(KeyGroups.measure(MACHINE_KEY, events), events)
    durations = intervals.groupBy("machine_id").agg(
        *(
            sum_where(F.col("state") == state, duration_us()).alias(f"{state}_us")
            for state in (ON, MAINTENANCE, RETIRED)
        )
    )
    return durations.withColumn(
        "availability", F.try_divide("on_us", F.col("on_us") + F.col("maintenance_us"))
    )


def machine_capacity_epochs(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Split each machine's history into epochs at capacity updates and compute their uptime and downtime.

    An epoch starts at a machine's first event and at each later UPDATE, and reports its initial ``cpus``.
    Zero-length epochs are included; events with a null CPU capacity are ignored.
    """
    capacity_events = read_log(spark, data_root, "machine_events").filter(
        F.col("cpus").isNotNull()
    )
    machine_groups = KeyGroups.measure(MACHINE_KEY, capacity_events)
    order_cols = ["time_us", "event_type", "cpus"]
    intervals = machine_groups.scan(
        build_state_intervals(machine_groups, capacity_events, "cpus"),
        order_cols,
        position=running_count(),
    )
    is_epoch_start = (F.col("position") == 1) | is_event_type(UPDATE)
    with_epochs = machine_groups.scan(
        intervals, order_cols, epochs=running_count(is_epoch_start)
    )
    return with_epochs.groupBy(
        "machine_id", (F.col("epochs") - 1).alias("epoch_no")
    ).agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.max(F.when(is_epoch_start, F.col("cpus"))).alias("cpus"),
        sum_where(F.col("state") == ON, duration_us()).alias("on_us"),
        sum_where(F.col("state") != ON, duration_us()).alias("off_us"),
    )


def machine_outages(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return each machine outage with its duration and distinct eviction count.

    An outage runs from the REMOVE that takes a machine offline to the next ADD. Its end and duration are
    null if the machine never comes back online.
    """
    machine_events = read_log(spark, data_root, "machine_events")
    task_events = read_log(spark, data_root, "task_events").filter(has_event_time())
    machine_groups = KeyGroups.measure(
        MACHINE_KEY, machine_events, filter_events_with_machine(task_events, EVICT)
    )
    outage_intervals = outages(machine_groups, machine_events).withColumn(
        "duration_us", duration_us()
    )
    return count_points_in_intervals(
        machine_groups,
        outage_intervals,
        deduplicate_events_with_machine(task_events, EVICT),
        "evictions",
    )


def hourly_power_lost(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the total CPU time and the CPU time lost to maintenance per hour.

    This breaks the overall downtime metric down by hour to show when the loss occurred. Retired machines
    are excluded from both totals.
    """
    intervals = build_service_intervals(
        read_log(spark, data_root, "machine_events")
    ).filter(has_positive_duration())
    return (
        split_into_periods(intervals, HOUR, "hour_no")
        .groupBy("hour_no")
        .agg(
            resource_seconds("cpus").alias("cpu_seconds"),
            resource_seconds(
                F.when(F.col("state") == MAINTENANCE, F.col("cpus"))
            ).alias("lost_cpu_seconds"),
            power_lost_pct(),
        )
    )


def cluster_capacity_timeline(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the online machine count, CPU and memory after each machine event timestamp.

    Each event contributes its machine's capacity until that machine's next event, so the timeline
    is a running sum and needs no join between machines and timestamps.
    """
    machine_events = read_log(spark, data_root, "machine_events")
    machine_groups = KeyGroups.measure(MACHINE_KEY, machine_events)
    order_cols = ["time_us", "event_type", "cpus", "memory"]
    states = machine_groups.scan(
        get_machine_history(machine_groups, machine_events, order_cols),
        order_cols,
        switch=latest_add_or_remove(),
        known_cpus=latest("cpus"),
        known_memory=latest("memory"),
        next=next_row("time_us"),
    )
    is_online = ~F.col("switch").eqNullSafe(REMOVE)
    metrics = {
        "machines_on": F.lit(1),
        "cpus_on": F.col("known_cpus"),
        "memory_on": F.col("known_memory"),
    }
    contributions = states.select(
        F.col("time_us").alias("start_us"),
        F.col("next.time_us").alias("end_us"),
        *(F.when(is_online, value).alias(name) for name, value in metrics.items()),
    )
    # The whole timeline is a single group, so it is split into slices when the log is large.
    return with_levels_at_points(
        KeyGroups.measure([], machine_events), None, contributions, list(metrics)
    )


def machine_attribute_history(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the validity interval of each machine attribute value; ``to_us`` is null for the current value.

    Setting the same value again extends the interval, and deleting an absent attribute is a no-op. Values
    are compared as exact strings using null-safe equality.
    """
    events = read_log(spark, data_root, "machine_attributes")
    attribute_groups = KeyGroups.measure(ATTRIBUTE_KEY, events)
    state_cols = ("attribute_deleted", "attribute_value")
    changes = deduplicate_changes(attribute_groups.colocate(events)).withColumn(
        "attribute_value", value_after_change()
    )
    with_previous = attribute_groups.scan(
        changes, ["time_us"], before=previous_row(*state_cols)
    )
    effective_changes = with_previous.filter(
        ~F.struct(*state_cols).eqNullSafe(F.col("before"))
    ).drop("before")
    intervals = attribute_groups.scan(
        effective_changes, ["time_us"], next=next_row("time_us")
    ).filter(~F.col("attribute_deleted"))
    return intervals.select(
        *ATTRIBUTE_KEY,
        F.col("time_us").alias("from_us"),
        F.col("next.time_us").alias("to_us"),
        "attribute_value",
    )
