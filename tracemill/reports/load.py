"""Machine and cluster load and utilisation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    has_finite_duration,
    has_positive_duration,
    duration_us,
)
from tracemill.functions.statistics import sum_where
from tracemill.model.load import (
    split_usage_into_windows,
    build_load_segments,
    compute_utilisation_with_evictions,
    mean_window_load,
    with_capacity,
)
from tracemill.model.machines import compute_mean_capacity
from tracemill.model.tasks import (
    attempts,
    close_open_attempts,
    filter_events_with_machine,
)
from tracemill.operators.curves import build_step_curve
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import split_into_periods, merge_intervals
from tracemill.schema import (
    CPU,
    FIVE_MINUTES,
    HOUR,
    MACHINE_KEY,
    MEMORY,
    SCHEDULE,
    TASK_KEY,
)
from tracemill.sources.logs import DataRoot, read_log

_WINDOWS_PER_HOUR = HOUR // FIVE_MINUTES


def machine_load_segments(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Build each machine's step curve of CPU and memory load and utilisation from overlapping usage records.

    Returns one row per resource and pair of consecutive interval boundaries, including gaps. Duplicate
    usage records each add to the load. Utilisation is load divided by the machine's mean capacity, or null
    if the capacity is unknown or 0.
    """
    usage = read_log(spark, data_root, "task_usage")
    machine_groups = KeyGroups.measure(MACHINE_KEY, usage)
    segments = build_load_segments(
        machine_groups, usage.filter(has_positive_duration())
    )
    return with_capacity(
        machine_groups, segments, read_log(spark, data_root, "machine_events")
    ).select(
        "resource",
        "machine_id",
        "start_us",
        "end_us",
        F.col("active").alias("active_rows"),
        F.col("level").alias("total_load"),
        "utilisation",
    )


def machine_hourly_utilisation(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute each machine's time-weighted mean and exact peak CPU load for every hour with usage data.

    ``busy_us`` is the time covered by at least one usage record. The mean is taken over the full hour, with
    uncovered time counted as zero load.
    """
    usage = read_log(spark, data_root, "task_usage")
    segments = build_load_segments(
        KeyGroups.measure(MACHINE_KEY, usage),
        usage.filter(has_finite_duration()),
        [CPU],
    )
    hourly_load = (
        split_into_periods(segments.filter(F.col("active") > 0), HOUR, "hour_no")
        .groupBy("machine_id", "hour_no")
        .agg(
            F.sum(duration_us()).alias("busy_us"),
            mean_window_load("level", HOUR).alias("mean_load"),
            F.max("level").alias("peak_load"),
        )
    )
    load_with_capacity = hourly_load.join(
        compute_mean_capacity(read_log(spark, data_root, "machine_events")),
        "machine_id",
        "left",
    )
    return load_with_capacity.select(
        *hourly_load.columns,
        F.try_divide("mean_load", "cpus").alias("mean_utilisation")
    )


def machine_overload_episodes(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find periods when a machine's CPU or memory load exceeded capacity, with peak utilisation and eviction count.

    Uses each machine's mean capacity and skips machines without a positive one. An episode lasts while the
    load stays strictly above capacity. Usage records and EVICT events are not deduplicated.
    """
    machine_groups, segments = compute_utilisation_with_evictions(
        read_log(spark, data_root, "machine_events"),
        read_log(spark, data_root, "task_events"),
        read_log(spark, data_root, "task_usage").filter(has_positive_duration()),
    )
    overloaded = segments.filter(F.col("level") > F.col("capacity"))
    episodes = merge_intervals(
        machine_groups.within("resource"),
        overloaded.select(
            "machine_id", "resource", "start_us", "end_us", "utilisation", "points"
        ),
        F.max("utilisation").alias("peak_utilisation"),
        F.sum("points").alias("evictions"),
    )
    return episodes.select(
        "resource", "machine_id", "start_us", "end_us", "peak_utilisation", "evictions"
    )


def machine_overcommit(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Report by how much, and for how long, the CPU requests of running tasks exceeded each machine's capacity.

    Each attempt reserves its CPU request (0 if unknown) from when it is scheduled until it ends, so this reflects
    allocation regardless of actual usage. ``overcommitted_us`` is null for a machine of unknown capacity.
    """
    events = read_log(spark, data_root, "task_events")
    task_attempts = close_open_attempts(
        attempts(KeyGroups.measure(TASK_KEY, events), events, greatest=[CPU.request]),
        events,
    )
    allocations = task_attempts.filter(
        F.col("machine_id").isNotNull() & has_positive_duration()
    ).fillna({CPU.request: 0.0})
    machine_groups = KeyGroups.measure(
        MACHINE_KEY, filter_events_with_machine(events, SCHEDULE)
    )
    allocation_curve = build_step_curve(
        machine_groups, allocations, {CPU.name: CPU.request}
    )
    curve_with_capacity = with_capacity(
        machine_groups, allocation_curve, read_log(spark, data_root, "machine_events")
    )
    overcommitted_us = sum_where(F.col("level") > F.col("capacity"), duration_us())
    return curve_with_capacity.groupBy("machine_id").agg(
        F.max("active").alias("peak_tasks"),
        F.max("level").alias("peak_booked"),
        F.max("capacity").alias("capacity"),
        F.when(F.count("capacity") > 0, overcommitted_us).alias("overcommitted_us"),
    )


def cluster_usage_timeline(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return cluster load and task and machine counts per five-minute window, with a one-hour CPU moving average.

    Each usage record is weighted by the fraction of the window it covers. Windows with no usage records are
    omitted from the output and count as 0 in the moving average.
    """
    windowed_usage = split_usage_into_windows(read_log(spark, data_root, "task_usage"))
    machine_loads = windowed_usage.groupBy("window_no", "machine_id").agg(
        mean_window_load(CPU.usage).alias("cpu_load"),
        mean_window_load(MEMORY.usage).alias("memory_load"),
    )
    cluster_loads = machine_loads.groupBy("window_no").agg(
        F.sum("cpu_load").alias("cpu_load"),
        F.sum("memory_load").alias("memory_load"),
        F.count("*").alias("machines"),
    )
    task_counts = windowed_usage.groupBy("window_no").agg(
        F.count_distinct(*TASK_KEY).alias("tasks")
    )

    # Explode each window into itself and the next eleven windows, so the moving average needs no global sort.
    exploded = cluster_loads.join(task_counts, "window_no").withColumn(
        "age", F.explode(F.lit(list(range(_WINDOWS_PER_HOUR))))
    )
    metric_cols = ("cpu_load", "memory_load", "tasks", "machines")
    current_window_metrics = [
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in metric_cols
    ]
    grouped_by_window = exploded.groupBy(
        (F.col("window_no") + F.col("age")).alias("window_no")
    )
    timeline = grouped_by_window.agg(
        *current_window_metrics,
        (F.sum("cpu_load") / _WINDOWS_PER_HOUR).alias("cpu_load_hour")
    ).dropna(subset="tasks")
    return timeline.select(
        (F.col("window_no") * FIVE_MINUTES).alias("window_start_us"),
        *metric_cols,
        "cpu_load_hour"
    )
