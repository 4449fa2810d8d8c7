"""Reports that evaluate task constraints against machine attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.statistics import sum_where
from tracemill.model.attributes import (
    ATTRIBUTE_KEY,
    CONDITION_KEY,
    as_comparable_text,
    satisfies_condition,
    value_after_change,
)
from tracemill.model.profiles import build_exception_bitmaps
from tracemill.model.tasks import filter_events_with_machine
from tracemill.operators.asof import asof_join
from tracemill.operators.groups import KeyGroups
from tracemill.schema import MACHINE_KEY, SCHEDULE, TASK_KEY
from tracemill.scratch import materialise
from tracemill.session import get_shuffle_partitions
from tracemill.sources.logs import DataRoot, read_log

_PLACEMENT_KEY = (*TASK_KEY, "time_us", "machine_id")


def constraint_violations(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find placements that violated task constraints, using the constraints and attributes as of placement time.

    A task's constraint rows at one timestamp supersede its earlier ones. ``conditions`` counts those in
    effect at placement time, and ``broken`` counts those that the machine did not satisfy.
    """
    schedule_events = filter_events_with_machine(
        read_log(spark, data_root, "task_events"), SCHEDULE
    )
    constraints = read_log(spark, data_root, "task_constraints")
    attributes = read_log(spark, data_root, "machine_attributes")

    task_groups = KeyGroups.measure(TASK_KEY, schedule_events, constraints)
    placements = task_groups.colocate(
        schedule_events.select(*_PLACEMENT_KEY)
    ).distinct()
    conditions = task_groups.colocate(
        constraints.withColumnRenamed("time_us", "stated_us")
    ).distinct()
    versioned = asof_join(
        task_groups,
        placements,
        conditions.select(*TASK_KEY, "stated_us"),
        "set",
        changed_at="stated_us",
    )
    checks = task_groups.within("stated_us").join(
        versioned.select(*_PLACEMENT_KEY, "set.stated_us"), conditions
    )

    changes = attributes.select(
        *ATTRIBUTE_KEY,
        "time_us",
        "attribute_deleted",
        value_after_change().alias("value")
    )
    checks_with_attributes = asof_join(
        KeyGroups.measure(MACHINE_KEY, schedule_events, attributes).within(
            "attribute_name"
        ),
        checks.select(*_PLACEMENT_KEY, *CONDITION_KEY),
        changes,
        "attribute",
        prefer=F.struct("attribute_deleted", "value"),
    )
    violation_counts = checks_with_attributes.groupBy(*_PLACEMENT_KEY).agg(
        F.count("*").alias("conditions"),
        F.count_if(~satisfies_condition(F.col("attribute.value"))).alias("broken"),
    )
    return violation_counts.filter(F.col("broken") > 0)


def eligible_machines(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Count the machines that satisfy each constrained task's latest conditions at the end of the trace.

    This identifies tasks that are hard or impossible to schedule. Every machine in the attribute log
    is considered, online or not. To avoid a cross join of tasks and machines, each distinct condition
    set is evaluated once and its count is joined back to the tasks that use it.
    """
    attributes = read_log(spark, data_root, "machine_attributes")
    conditions = materialise(
        _get_latest_conditions(read_log(spark, data_root, "task_constraints"))
    )
    tasks = conditions.select(*TASK_KEY, "conditions", "demands", "set_id").distinct()
    task_results = KeyGroups.measure(["set_id"], conditions).join(
        tasks, _evaluate_condition_sets(conditions, attributes), "left"
    )

    total_machines = attributes.agg(F.count_distinct("machine_id")).scalar()
    eligible_count = F.when(F.col("demands") > 0, F.col("admitted")).otherwise(
        total_machines - F.col("barred")
    )
    return task_results.fillna(0, ["admitted", "barred"]).select(
        *TASK_KEY, "conditions", eligible_count.alias("machines")
    )


def _evaluate_condition_sets(conditions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count the ``barred`` and ``admitted`` machines for each condition set.

    A ``demanding`` condition has an allowlist of machines, and any other condition has a denylist.
    ``barred`` counts machines on any denylist, and ``admitted`` counts the remaining machines that are on
    every allowlist. The lists are bitmaps over machine profiles, so machines that no condition
    distinguishes are evaluated only once.
    """
    condition_sets = conditions.select(
        "set_id", "demands", "demanding", *CONDITION_KEY
    ).distinct()
    exception_bitmaps = build_exception_bitmaps(conditions, attributes)

    # The join has a high fan-out, so its inputs must not be coalesced into a few partitions. If either side
    # is small enough to broadcast, the groupBy below reuses the partitioning of the other side.
    num_partitions = get_shuffle_partitions(conditions.sparkSession)
    requires_attribute = F.col("demanding")
    bitmap_words = (
        KeyGroups.measure(CONDITION_KEY, conditions)
        .join(
            condition_sets.repartition(num_partitions, "set_id"),
            exception_bitmaps.repartition(num_partitions, "word"),
        )
        .groupBy("set_id", "demands", "word")
        .agg(
            F.count_if(requires_attribute).alias("met"),
            F.bit_and(F.when(requires_attribute, F.col("bits"))).alias("admitted"),
            F.coalesce(
                F.bit_or(F.when(~requires_attribute, F.col("bits"))), F.lit(0)
            ).alias("barred"),
        )
    )
    eligible_count = F.bit_count(
        F.col("admitted").bitwiseAND(F.bitwise_not("barred"))
    ) * F.col("word.weight")
    return bitmap_words.groupBy("set_id").agg(
        sum_where(F.col("met") == F.col("demands"), eligible_count).alias("admitted"),
        F.sum(F.bit_count("barred") * F.col("word.weight")).alias("barred"),
    )


def _get_latest_conditions(constraints: DataFrame) -> DataFrame:
    """Return each task's latest conditions, with their count and a ``set_id`` hash of the whole set.

    A condition is ``demanding`` if a machine without the attribute fails it; ``demands`` counts those conditions.
    """
    task_groups = KeyGroups.measure(TASK_KEY, constraints)
    with_latest_time = task_groups.totals(
        task_groups.colocate(constraints).distinct(), latest_us=F.max("time_us")
    )
    # Null and empty values count as separate conditions but normalise to the same predicate.
    predicates = (
        with_latest_time.filter(F.col("time_us") == F.col("latest_us"))
        .withColumn("attribute_value", as_comparable_text("attribute_value"))
        .groupBy(*TASK_KEY, *CONDITION_KEY)
        .count()
        .withColumn("demanding", ~satisfies_condition(F.lit("")))
    )
    with_totals = task_groups.totals(
        predicates,
        conditions=F.sum("count"),
        demands=F.count_if("demanding"),
        high=F.bit_xor(F.xxhash64(F.lit(1), *CONDITION_KEY)),
        low=F.bit_xor(F.xxhash64(F.lit(2), *CONDITION_KEY)),
    )
    return with_totals.withColumn("set_id", F.struct("high", "low")).drop(
        "count", "high", "low"
    )
