"""Resource contention reports: slowdown, stranded capacity, memory pressure and work lost to preemption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    clamp_to_trace_start,
    has_finite_duration,
    has_positive_duration,
    duration_us,
    period_index,
    period_start,
)
from tracemill.functions.statistics import percentage, sum_where
from tracemill.model.load import (
    split_usage_into_windows,
    utilisation_band,
    mean_window_load,
)
from tracemill.model.machines import compute_mean_capacity, build_online_intervals
from tracemill.model.preemption import find_preemptions
from tracemill.model.tasks import (
    TIME_ORDER,
    UNKNOWN_MACHINE,
    attempts,
    is_terminal_event,
    starts_or_ends_run,
    get_task_history,
)
from tracemill.operators.asof import asof_join
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import split_into_periods
from tracemill.operators.running import preceding_max, previous_row
from tracemill.schema import (
    CPU,
    EVICT,
    FIVE_MINUTES,
    HOUR,
    JOB_KEY,
    MACHINE_KEY,
    MACHINE_RESOURCES,
    MEMORY,
    SECOND,
    TASK_KEY,
)
from tracemill.sources.logs import DataRoot, read_log

SATURATION_THRESHOLD = 0.9


def slowdown_by_machine_load(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the mean task slowdown in each 10% band of machine CPU utilisation.

    Cycles per instruction are not comparable across programs, so each sample is normalised by its job's
    mean; 1.1 means 10% slower than usual. A usage record counts as one sample in every five-minute
    window it overlaps. Machines without a positive mean capacity are excluded.
    """
    usage = read_log(spark, data_root, "task_usage")
    job_windows = (
        split_usage_into_windows(usage)
        .groupBy("machine_id", "window_no", "job_id")
        .agg(
            mean_window_load(CPU.usage).alias("load"),
            F.sum("cycles_per_instruction").alias("cycles"),
            F.count("cycles_per_instruction").alias("samples"),
        )
    )
    job_windows = KeyGroups.measure(JOB_KEY, usage).totals(
        job_windows, job_cycles=F.sum("cycles"), job_samples=F.sum("samples")
    )
    machine_windows = job_windows.groupBy("machine_id", "window_no").agg(
        F.sum("load").alias("load"),
        sum_where(F.col("job_cycles") > 0, "samples").alias("samples"),
        F.sum(F.try_divide(F.col("cycles") * F.col("job_samples"), "job_cycles")).alias(
            "slowdowns"
        ),
    )
    return (
        machine_windows.join(
            compute_mean_capacity(read_log(spark, data_root, "machine_events")),
            "machine_id",
        )
        .filter((F.col("cpus") > 0) & (F.col("samples") > 0))
        .groupBy(utilisation_band("load", "cpus").alias("band"))
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("slowdowns") / F.sum("samples")).alias("mean_slowdown"),
        )
    )


def stranded_capacity(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute hourly free CPU and memory time, and how much was stranded because the other resource was saturated.

    Uses the mean load per five-minute window for each machine of known capacity, from the trace's first window with
    usage data to its last. A window with no usage records counts as idle for the time the machine was online. A
    resource is saturated at 90% or more of the machine's mean capacity.
    """
    usage = read_log(spark, data_root, "task_usage")
    machine_events = read_log(spark, data_root, "machine_events")
    window_intervals = split_usage_into_windows(usage).unionByName(
        _split_online_time_into_windows(machine_events, usage), allowMissingColumns=True
    )
    effective_duration_us = F.when(F.count("job_id") > 0, FIVE_MINUTES).otherwise(
        F.sum(duration_us())
    )
    window_loads = window_intervals.groupBy("machine_id", "window_no").agg(
        (effective_duration_us / SECOND).alias("seconds"),
        *(
            mean_window_load(resource.usage).alias(resource.usage)
            for resource in MACHINE_RESOURCES
        ),
    )
    capacities = compute_mean_capacity(machine_events).filter("cpus > 0 AND memory > 0")

    agg_exprs = []
    for name, resource, other_resource in (
        ("cpu", CPU, MEMORY),
        ("memory", MEMORY, CPU),
    ):
        free_seconds = F.greatest(
            F.col(resource.capacity) - F.col(resource.usage), F.lit(0)
        ) * F.col("seconds")
        is_other_saturated = F.col(
            other_resource.usage
        ) >= SATURATION_THRESHOLD * F.col(other_resource.capacity)
        agg_exprs.append(F.sum(free_seconds).alias(f"free_{name}_seconds"))
        agg_exprs.append(
            sum_where(is_other_saturated, free_seconds).alias(
                f"stranded_{name}_seconds"
            )
        )
    hour_no = period_index(F.col("window_no") * FIVE_MINUTES, HOUR)
    return (
        window_loads.join(capacities, "machine_id")
        .groupBy(hour_no.alias("hour_no"))
        .agg(*agg_exprs)
    )


def _split_online_time_into_windows(
    machine_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Clip machine online intervals to the usage log's time range and split them into five-minute windows."""
    range_start = period_start(F.min("start_us"), FIVE_MINUTES)
    range_end = period_start(F.max("end_us") - 1, FIVE_MINUTES) + FIVE_MINUTES
    usage_range = (
        task_usage.filter(has_finite_duration())
        .agg(F.struct(range_start.alias("opens"), range_end.alias("closes")))
        .scalar()
    )
    online_intervals = build_online_intervals(
        KeyGroups.measure(MACHINE_KEY, machine_events), machine_events
    ).withColumn("watched", usage_range)
    clipped = online_intervals.filter(F.col("watched.opens").isNotNull()).select(
        "machine_id",
        F.greatest("start_us", "watched.opens").alias("start_us"),
        F.least("end_us", "watched.closes").alias("end_us"),
    )
    return split_into_periods(
        clipped.filter(has_positive_duration()), FIVE_MINUTES, "window_no"
    )


def endings_at_memory_limit(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Report, per terminal event type, how often the task had just reached its memory limit.

    Each terminal event is matched to its attempt's last usage record that has both peak and assigned memory; ties
    prefer a record that reached the limit. The record must be on the attempt's machine, start no earlier than the
    task's previous terminal event, and end after the attempt was scheduled. Events are deduplicated.
    """
    usage = read_log(spark, data_root, "task_usage")
    attempt_events = read_log(spark, data_root, "task_events").filter(
        starts_or_ends_run()
    )
    task_groups = KeyGroups.measure(TASK_KEY, usage, attempt_events)
    events = task_groups.scan(
        get_task_history(
            task_groups, attempt_events, TIME_ORDER, MACHINE_KEY
        ).withColumn("placed_on", F.when(~is_terminal_event(), F.col("machine_id"))),
        TIME_ORDER,
        before=previous_row("time_us", "placed_on"),
        last_ended_us=preceding_max(F.when(is_terminal_event(), F.col("time_us"))),
    )
    machine_id = F.coalesce("machine_id", "before.placed_on", F.lit(UNKNOWN_MACHINE))
    terminal_events = events.filter(is_terminal_event()).withColumn(
        "machine_id", machine_id
    )

    reached_limit = F.col("maximum_memory_usage") >= F.col("assigned_memory_usage")
    memory_peaks = usage.select(
        *TASK_KEY, *MACHINE_KEY, "start_us", "end_us", reached_limit.alias("reached")
    ).dropna(subset="reached")
    task_machine_groups = task_groups.within(*MACHINE_KEY)
    tiebreaker = F.struct("reached", "end_us")
    matched = asof_join(
        task_machine_groups,
        terminal_events,
        memory_peaks,
        "peak",
        changed_at="start_us",
        strict=True,
        prefer=tiebreaker,
    )
    is_stale = (F.col("peak.start_us") < F.col("last_ended_us")) | (
        F.col("peak.end_us") <= F.col("before.time_us")
    )
    with_valid_peaks = matched.withColumn(
        "peak", F.when(is_stale, None).otherwise(F.col("peak"))
    )
    counts = with_valid_peaks.groupBy(F.col("event_type").alias("end_type")).agg(
        F.count("*").alias("endings"),
        F.count("peak").alias("measured"),
        F.count_if("peak.reached").alias("at_limit"),
    )
    return counts.withColumn(
        "at_limit_pct", percentage(F.col("at_limit"), F.col("measured"))
    )


def work_lost_to_preemption(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the evictions caused, distinct jobs affected and runtime lost for each preempting job.

    An eviction's lost time is the duration of the attempt it ended on that machine, excluding any time
    before the trace started. It is 0 if the log has no matching attempt.
    """
    events = read_log(spark, data_root, "task_events")
    evicted_attempts = attempts(KeyGroups.measure(TASK_KEY, events), events).filter(
        F.col("end_type") == EVICT
    )
    duration_seconds = (
        clamp_to_trace_start("end_us") - clamp_to_trace_start("start_us")
    ) / SECOND
    attempt_durations = evicted_attempts.select(
        *TASK_KEY,
        "machine_id",
        F.col("end_us").alias("time_us"),
        duration_seconds.alias("seconds"),
    )
    preemptions = (
        find_preemptions(events)
        .join(attempt_durations, [*TASK_KEY, "machine_id", "time_us"], "left")
        .fillna({"seconds": 0.0})
    )
    lost_work = preemptions.groupBy("by_job_id").agg(
        F.count("*").alias("evictions"),
        F.count_distinct("job_id").alias("jobs_hit"),
        F.sum("seconds").alias("lost_seconds"),
    )
    return lost_work.withColumnRenamed("by_job_id", "job_id")
