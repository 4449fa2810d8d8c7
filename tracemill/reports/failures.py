"""Failure analysis reports: eviction cascades, shared failure domains and failure attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.clock import has_event_time
from tracemill.functions.columns import is_event_type
from tracemill.model.preemption import find_preemptions
from tracemill.model.tasks import (
    deduplicate_events_with_machine,
    filter_events_with_machine,
)
from tracemill.operators.asof import asof_join
from tracemill.operators.graphs import connected_components, find_roots
from tracemill.operators.groups import KeyGroups
from tracemill.schema import EVICT, FAIL, JOB_KEY, MACHINE_KEY, SCHEDULE, TASK_KEY
from tracemill.scratch import materialise
from tracemill.sources.logs import DataRoot, read_log

BLAME_ITERATIONS = 10

_MATERIALISE_INTERVAL = 5
_EVICTION_KEY = (*TASK_KEY, "time_us", "machine_id")


def eviction_cascades(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Trace eviction cascades, in which an evicted task is rescheduled and preempts another task.

    Returns every eviction with its ``depth`` in the cascade and the cascade's root eviction.
    """
    events = read_log(spark, data_root, "task_events").filter(has_event_time())
    cascade_nodes = find_roots(_find_eviction_parents(events)).select(
        "node.*", "root", "depth"
    )
    evictions = deduplicate_events_with_machine(events, EVICT).join(
        cascade_nodes, list(_EVICTION_KEY), "left"
    )
    return evictions.select(
        *_EVICTION_KEY,
        F.coalesce("depth", F.lit(0)).alias("depth"),
        *(
            F.coalesce(f"root.{column}", column).alias(f"root_{column}")
            for column in _EVICTION_KEY
        ),
    )


def _find_eviction_parents(task_events: DataFrame) -> DataFrame:
    """Link each eviction to the preempting task's own latest eviction, unless that task was rescheduled in between."""
    preemptions = materialise(
        find_preemptions(task_events).select(
            F.struct(*_EVICTION_KEY).alias("node"),
            F.col("by_job_id").alias("job_id"),
            F.col("by_task_index").alias("task_index"),
            "time_us",
            (F.col("time_us") + F.col("lag_us")).alias("placed_us"),
        )
    )
    evictions = filter_events_with_machine(task_events, EVICT).select(*_EVICTION_KEY)
    placements = filter_events_with_machine(task_events, SCHEDULE).select(
        *TASK_KEY, "time_us"
    )
    preemptor_groups = KeyGroups.measure(
        TASK_KEY, preemptions, filter_events_with_machine(task_events, SCHEDULE, EVICT)
    )
    matched = asof_join(
        preemptor_groups,
        preemptions,
        evictions,
        "evicted",
        strict=True,
        prefer=-F.col("machine_id"),
    )
    matched = asof_join(
        preemptor_groups,
        matched.dropna(subset="evicted"),
        placements,
        "placed",
        at="placed_us",
        strict=True,
    )
    already_rescheduled = F.coalesce(
        F.col("placed.time_us") > F.col("evicted.time_us"), F.lit(False)
    )
    parent = F.struct(*TASK_KEY, "evicted.time_us", "evicted.machine_id")
    return matched.filter(~already_rescheduled).select("node", parent.alias("parent"))


def failure_domains(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Find connected components of jobs and machines linked by repeated failures, to be investigated together.

    An edge links a job to a machine on which it failed at least twice. A domain's ID is its minimum job ID.
    """
    failures = deduplicate_events_with_machine(
        read_log(spark, data_root, "task_events"), FAIL
    )
    repeated_failures = (
        failures.groupBy("job_id", "machine_id").count().filter(F.col("count") > 1)
    )
    # 'job' sorts before 'machine', so a component's minimum node is the job with the lowest ID.
    edges = repeated_failures.select(
        _member_struct("job", "job_id").alias("node"),
        _member_struct("machine", "machine_id").alias("neighbour"),
    )
    members = materialise(
        connected_components(edges).select(
            "node.*", F.col("component.member_id").alias("domain_id")
        )
    )
    members_with_counts = KeyGroups.measure(["domain_id"], members).totals(
        members,
        domain_jobs=F.count_if(F.col("kind") == "job"),
        domain_machines=F.count_if(F.col("kind") == "machine"),
    )
    return members_with_counts.select(
        "kind", "member_id", "domain_id", "domain_jobs", "domain_machines"
    )


def _member_struct(kind: str, id_col: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(id_col).alias("member_id"))


def machine_failure_blame(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Estimate a failure factor per machine to distinguish faulty machines from those that ran failure-prone jobs.

    Failures are modelled as placements * job failure rate * machine factor, with rates and factors
    fitted alternately. A ``factor`` above 1 means more failures than expected from the machine's jobs.
    """
    raw_events = filter_events_with_machine(
        read_log(spark, data_root, "task_events"), SCHEDULE, FAIL
    )
    events = raw_events.select(
        *TASK_KEY, "time_us", "event_type", "machine_id"
    ).distinct()
    counts = events.groupBy("job_id", "machine_id").agg(
        F.count_if(is_event_type(SCHEDULE)).alias("placed"),
        F.count_if(is_event_type(FAIL)).alias("failed"),
    )
    job_machine_pairs = materialise(counts.filter(F.col("placed") > 0))
    job_groups = KeyGroups.measure(JOB_KEY, job_machine_pairs)
    machine_groups = KeyGroups.measure(MACHINE_KEY, job_machine_pairs)

    # Jobs with no failures have a rate of 0 in every iteration, so their pairs can be filtered out up front.
    fitted = job_groups.totals(job_machine_pairs, job_failures=F.sum("failed")).filter(
        F.col("job_failures") > 0
    )
    fitted = fitted.withColumn("factor", F.lit(1.0))
    machine_factor = (1 + F.col("failures")) / (1 + F.col("expected"))
    for iteration in range(BLAME_ITERATIONS):
        if iteration and iteration % _MATERIALISE_INTERVAL == 0:
            fitted = materialise(fitted)
        fitted = job_groups.totals(
            fitted, exposure=F.sum(F.col("placed") * F.col("factor"))
        )
        job_failure_rate = F.col("job_failures") / F.col("exposure")
        fitted = machine_groups.totals(
            fitted,
            expected=F.sum(F.col("placed") * job_failure_rate),
            failures=F.sum("failed"),
        )
        fitted = fitted.withColumn("factor", machine_factor)

    observed = job_machine_pairs.groupBy("machine_id").agg(
        F.sum("placed").alias("placements"), F.sum("failed").alias("failures")
    )
    expected = fitted.groupBy("machine_id").agg(F.max("expected").alias("expected"))
    return (
        observed.join(expected, "machine_id", "left")
        .fillna({"expected": 0.0})
        .withColumn("factor", machine_factor)
    )
