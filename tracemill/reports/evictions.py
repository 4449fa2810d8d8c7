"""Eviction reports: breakdowns by task class, machine and load, survival curves and preemption pairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.clock import (
    has_finite_duration,
    has_positive_duration,
    has_event_time,
    duration_us,
    period_index,
)
from tracemill.functions.columns import is_event_type
from tracemill.functions.statistics import correlation
from tracemill.model.load import (
    split_usage_into_windows,
    utilisation_band,
    compute_utilisation_with_evictions,
    mean_window_load,
)
from tracemill.model.preemption import find_preemptions
from tracemill.model.tasks import (
    TIME_ORDER,
    attempts,
    deduplicate_events_with_machine,
    close_open_attempts,
    filter_events_with_machine,
)
from tracemill.operators.asof import asof_join
from tracemill.operators.curves import with_levels_at_points
from tracemill.operators.groups import KeyGroups, key_by_key
from tracemill.operators.intervals import covered_periods
from tracemill.schema import (
    CPU,
    EVICT,
    FIVE_MINUTES,
    HOUR,
    MACHINE_KEY,
    MEMORY,
    MINUTE,
    TASK_KEY,
    TRACE_START,
)
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log

TOP_MACHINES = 10


def eviction_probability_cube(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the fraction of tasks evicted by scheduling class, by priority, by both and overall (null means all).

    A task counts once in each group it appears in, so totals can be less than the sum of their cells.
    """
    events = read_log(spark, data_root, "task_events").filter(
        F.col("scheduling_class").isNotNull()
    )
    dimensions = ["scheduling_class", "priority"]
    task_cells = events.groupBy(*TASK_KEY, *dimensions).agg(
        F.bool_or(is_event_type(EVICT)).alias("hit")
    )
    grouping_sets = [
        [*TASK_KEY, *columns]
        for columns in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    task_cube = task_cells.groupingSets(grouping_sets, *TASK_KEY, *dimensions).agg(
        F.bool_or("hit").alias("hit")
    )
    counts = task_cube.groupBy(*dimensions).agg(
        F.count("*").alias("tasks"), F.count_if("hit").alias("evicted")
    )
    return counts.withColumn("probability", F.col("evicted") / F.col("tasks"))


def top_evicting_machines(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the ten machines with the most evictions in each hour, with their share of that hour's evictions.

    Events are deduplicated, and ties are broken by the lower machine ID.
    """
    evictions = deduplicate_events_with_machine(
        read_log(spark, data_root, "task_events").filter(has_event_time()), EVICT
    )
    hour_no = period_index("time_us", HOUR).alias("hour_no")
    counts = evictions.groupBy(hour_no, "machine_id").agg(
        F.count("*").alias("evictions")
    )
    # A rank-only window lets Spark limit each hour to ten rows before the shuffle; a windowed total would prevent that.
    rank = F.row_number().over(
        Window.partitionBy("hour_no").orderBy(F.desc("evictions"), "machine_id")
    )
    top_machines = counts.withColumn("place", rank).filter(
        F.col("place") <= TOP_MACHINES
    )
    hourly_totals = counts.groupBy("hour_no").agg(F.sum("evictions").alias("total"))
    share = F.col("evictions") / F.col("total")
    return top_machines.join(hourly_totals, "hour_no").select(
        "hour_no", "place", "machine_id", "evictions", share.alias("share")
    )


def load_at_eviction(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Return the machine's running task count, load and CPU capacity at the time of each eviction.

    Load is the sum of the usage records covering that timestamp, or 0 if there are none. Capacity is the
    machine's latest reported value as of that timestamp, or null if there is none.
    """
    evictions = filter_events_with_machine(
        read_log(spark, data_root, "task_events"), EVICT
    )
    usage = read_log(spark, data_root, "task_usage")
    capacity_events = read_log(spark, data_root, "machine_events").filter(
        F.col("cpus").isNotNull()
    )
    machine_groups = KeyGroups.measure(MACHINE_KEY, usage, evictions, capacity_events)

    # Overlapping usage records of one task each add to the load, but count as a single running task.
    candidate_usage = _filter_usage_near_events(machine_groups, usage, evictions)
    running_intervals = covered_periods(
        machine_groups.refined(TASK_KEY, candidate_usage), candidate_usage
    ).withColumn("running_tasks", F.lit(1))
    intervals = candidate_usage.unionByName(running_intervals, allowMissingColumns=True)
    return _with_load_and_capacity(
        machine_groups,
        deduplicate_events_with_machine(evictions, EVICT),
        intervals,
        capacity_events,
    )


@key_by_key
def _with_load_and_capacity(
    machines: KeyGroups, events: DataFrame, intervals: DataFrame, sizes: DataFrame
) -> DataFrame:
    events_with_load = with_levels_at_points(
        machines, events, intervals, ["running_tasks", "cpu_load", "memory_load"]
    )
    capacity_events = sizes.select("machine_id", "time_us", "event_type", "cpus")
    events_with_capacity = asof_join(
        machines,
        events_with_load,
        capacity_events,
        "size",
        prefer=F.struct("event_type", "cpus"),
    )
    return events_with_capacity.select(
        *events_with_load.columns,
        "size.cpus",
        F.try_divide("cpu_load", "size.cpus").alias("cpu_utilisation")
    )


def _filter_usage_near_events(
    machines: KeyGroups, task_usage: DataFrame, events: DataFrame
) -> DataFrame:
    """Keep usage records that may overlap an event. Most fall within a five-minute window with no events and are dropped."""
    load_cols = F.col(CPU.usage).alias("cpu_load"), F.col(MEMORY.usage).alias(
        "memory_load"
    )
    valid_usage = task_usage.filter(has_positive_duration()).select(
        "machine_id", *TASK_KEY, "start_us", "end_us", *load_cols
    )
    event_counts = events.groupBy(
        "machine_id", period_index("time_us", FIVE_MINUTES).alias("window_no")
    ).count()
    windowed_usage = valid_usage.withColumn(
        "window_no", period_index("start_us", FIVE_MINUTES)
    )
    spans_multiple_windows = period_index(F.col("end_us") - 1, FIVE_MINUTES) > F.col(
        "window_no"
    )
    candidate_usage = (
        machines.within("window_no")
        .join(windowed_usage, event_counts, "left")
        .filter(F.col("count").isNotNull() | spans_multiple_windows)
    )
    return materialise(candidate_usage.select(valid_usage.columns))


def eviction_rate_by_utilisation(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute evictions per machine-hour in each 10% utilisation band; the last band covers 100% and above.

    Unlike the cumulative curve, this normalises by the time machines spend at each load.
    """
    _, segments = compute_utilisation_with_evictions(
        read_log(spark, data_root, "machine_events"),
        read_log(spark, data_root, "task_events"),
        read_log(spark, data_root, "task_usage").filter(has_finite_duration()),
    )
    bands = segments.groupBy(
        "resource", utilisation_band("level", "capacity").alias("band")
    ).agg(
        (F.sum(duration_us().cast("double")) / HOUR).alias("machine_hours"),
        F.sum("points").alias("evictions"),
    )
    return bands.withColumn(
        "evictions_per_hour", F.col("evictions") / F.col("machine_hours")
    )


def load_eviction_correlation(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Correlate CPU load with eviction count per machine, over the five-minute windows that have usage data.

    Neither log is deduplicated. The coefficient is null for a machine whose load or eviction count is
    constant.
    """
    windowed_usage = split_usage_into_windows(
        read_log(spark, data_root, "task_usage").filter(F.col(CPU.usage).isNotNull())
    )
    window_loads = windowed_usage.groupBy("machine_id", "window_no").agg(
        mean_window_load(CPU.usage).alias("load")
    )
    evictions = filter_events_with_machine(
        read_log(spark, data_root, "task_events"), EVICT
    )
    eviction_counts = evictions.groupBy(
        "machine_id", period_index("time_us", FIVE_MINUTES).alias("window_no")
    ).count()
    data_points = window_loads.join(
        eviction_counts, ["machine_id", "window_no"], "left"
    ).fillna({"count": 0})
    return data_points.groupBy("machine_id").agg(
        F.count("*").alias("points"),
        F.sum("count").alias("evictions"),
        correlation("load", "count").alias("correlation"),
    )


def eviction_survival(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of minutes until eviction, per scheduling class.

    Attempts that end for another reason, or never end, are right-censored. Attempts that started
    before the trace are excluded because their age is unknown.
    """
    events = read_log(spark, data_root, "task_events")
    task_attempts = close_open_attempts(
        attempts(
            KeyGroups.measure(TASK_KEY, events),
            events,
            TIME_ORDER,
            ["scheduling_class"],
        ),
        events,
    )
    duration_counts = (
        task_attempts.filter(
            (F.col("start_us") >= TRACE_START) & F.col("scheduling_class").isNotNull()
        )
        .groupBy(
            "scheduling_class",
            period_index(duration_us(), MINUTE).alias("length_minutes"),
        )
        .agg(
            F.count_if(F.col("end_type") == EVICT).alias("evicted"),
            F.count("*").alias("runs"),
        )
    )
    # Window partitions stay small: one row per minute of duration, regardless of the number of attempts.
    class_window = Window.partitionBy("scheduling_class")
    at_risk = duration_counts.withColumn(
        "at_risk", F.sum("runs").over(class_window.orderBy(F.desc("length_minutes")))
    ).drop("runs")
    survival = F.product(1 - F.col("evicted") / F.col("at_risk")).over(
        class_window.orderBy("length_minutes")
    )
    return at_risk.filter(F.col("evicted") > 0).withColumn("survival", survival)


def preemption_pairs(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Match each eviction to the higher-priority task scheduled on the same machine within five seconds.

    The earliest matching placement is used, and one placement may preempt several tasks. Unmatched
    evictions, such as those caused by an outage, are excluded.
    """
    return find_preemptions(read_log(spark, data_root, "task_events"))
