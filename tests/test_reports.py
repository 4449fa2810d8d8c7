"""Test the reports with the least obvious rules against hand-computed results."""

import pytest

from tests.comparison import assert_rows_equal
from tests.traces import machine_event, task_event, usage, write_trace
from tracemill.reports import (
    colocation,
    constraints,
    contention,
    evictions,
    failures,
    machines,
    tasks,
)
from tracemill.schema import (
    ADD,
    EQUAL,
    EVICT,
    FAIL,
    GREATER_THAN,
    HOUR,
    KILL,
    LESS_THAN,
    NOT_EQUAL,
    REMOVE,
    SCHEDULE,
    SECOND,
    SUBMIT,
    UPDATE,
)

S = SECOND


@pytest.fixture
def run(either_spark, tmp_path):
    return lambda report, **logs: report(either_spark, write_trace(tmp_path, **logs))


def attribute(seconds, machine, name, value, deleted=False):
    fields = {
        "attribute_name": name,
        "attribute_value": value,
        "attribute_deleted": deleted,
    }
    return {"time_us": seconds * S, "machine_id": machine, **fields}


def make_task_constraint(job, operator, name, value, seconds=0):
    fields = {
        "comparison_operator": operator,
        "attribute_name": name,
        "attribute_value": value,
    }
    return {"time_us": seconds * S, "job_id": job, "task_index": 0, **fields}


def test_preemption_pairs_exclude_self_and_match_next_higher_priority_task(run):
    events = [
        task_event(700, 1, 0, EVICT, 5, priority=2),
        task_event(701, 1, 0, SCHEDULE, 5, priority=9),
        task_event(702, 1, 0, SCHEDULE, 5, priority=9),
        task_event(703, 2, 0, SCHEDULE, 5, priority=2),
        task_event(705, 4, 0, SCHEDULE, 5, priority=11),
        task_event(705, 3, 7, SCHEDULE, 5, priority=3),
    ]
    assert_rows_equal(
        run(evictions.preemption_pairs, task_events=events),
        [(1, 0, 700 * S, 5, 2, 3, 7, 3, 5 * S)],
    )


def test_eviction_cascade_resolves_to_root_and_breaks_at_intervening_placement(run):
    events = [task_event(700, 0, 0, EVICT, 100)]
    for job in range(1, 41):
        events.append(task_event(700 + 10 * job, job, 0, EVICT, machine=job))
        events.append(
            task_event(701 + 10 * job, job - 1, 0, SCHEDULE, machine=job, priority=1)
        )
    events.append(task_event(995, 29, 0, SCHEDULE, 200))

    result = run(failures.eviction_cascades, task_events=events).select(
        "job_id", "depth", "root_job_id"
    )
    assert_rows_equal(
        result,
        [(job, job, 0) if job < 30 else (job, job - 30, 30) for job in range(41)],
    )


def test_lost_work_is_counted_when_eviction_has_duplicate_with_null_machine(run):
    events = [
        task_event(0, 1, 0, SCHEDULE, 5),
        task_event(700, 1, 0, EVICT),
        task_event(700, 1, 0, EVICT, 5),
    ]
    events.append(task_event(701, 2, 0, SCHEDULE, 5, priority=9))
    assert_rows_equal(
        run(contention.work_lost_to_preemption, task_events=events), [(2, 1, 1, 100.0)]
    )


def test_failure_domains_distinguish_job_and_machine_with_same_id(run):
    repeated_failures = [
        task_event(seconds, job, 0, FAIL, machine)
        for job, machine in ((1, 2), (2, 3))
        for seconds in (7, 8)
    ]
    result = run(
        failures.failure_domains,
        task_events=repeated_failures + [task_event(9, 1, 0, FAIL, 3)] * 2,
    )
    assert_rows_equal(
        result,
        [
            ("job", 1, 1, 1, 1),
            ("machine", 2, 1, 1, 1),
            ("job", 2, 2, 1, 1),
            ("machine", 3, 2, 1, 1),
        ],
    )


def test_machine_failure_blame_controls_for_job_failure_rate(run):
    def make_run_events(job, machine, num_failures):
        event_types = [SCHEDULE] * 20 + [FAIL] * num_failures
        return [
            task_event(700, job, task, event_type, machine)
            for task, event_type in enumerate(event_types)
        ]

    events = (
        make_run_events(1, 10, num_failures=0)
        + make_run_events(1, 11, num_failures=8)
        + make_run_events(2, 12, num_failures=20)
    )
    factors = dict(
        run(failures.machine_failure_blame, task_events=events)
        .select("machine_id", "factor")
        .collect()
    )
    assert factors == pytest.approx({10: 0.2, 11: 1.8, 12: 1.0})


def test_eligible_machines_across_multiple_bitmap_words(run):
    attributes = [
        attribute(0, machine, "disks", str(machine)) for machine in range(200)
    ]
    attributes += [
        attribute(0, machine, "kernel", "new") for machine in range(0, 200, 2)
    ]
    attributes.append(attribute(700, 198, "kernel", "new", deleted=True))
    constraint_rows = [
        *(
            make_task_constraint(1, GREATER_THAN, "disks", "099"),
            make_task_constraint(1, EQUAL, "kernel", "new"),
        ),
        *(
            make_task_constraint(2, LESS_THAN, "disks", "150"),
            make_task_constraint(2, NOT_EQUAL, "kernel", "new"),
        ),
        *(
            make_task_constraint(3, EQUAL, "kernel", None),
            make_task_constraint(3, EQUAL, "kernel", ""),
        ),
        *(
            make_task_constraint(4, EQUAL, "disks", "7"),
            make_task_constraint(4, EQUAL, "disks", "007", seconds=700),
        ),
    ]
    result = run(
        constraints.eligible_machines,
        machine_attributes=attributes,
        task_constraints=constraint_rows,
    )
    assert_rows_equal(
        result, [(1, 0, 2, 49), (2, 0, 2, 75), (3, 0, 2, 101), (4, 0, 1, 0)]
    )


def test_anti_affinity_ignores_adjacent_intervals_and_needs_only_one_restricted_task(
    run,
):
    usage_rows = [
        usage(600, 900, 1, 0, 5),
        usage(900, 1200, 1, 1, 5),
        usage(800, 1000, 1, 2, 5),
        usage(0, 601, 1, 3, 5),
    ]
    restricted_events = [
        task_event(0, 1, 0, SUBMIT, different_machines_restriction=True)
    ]
    result = run(
        colocation.anti_affinity_violations,
        task_usage=usage_rows,
        task_events=restricted_events,
    )
    assert_rows_equal(result, [(1, 5, 0, 2, 800 * S), (1, 5, 0, 3, 600 * S)])


def test_colocation_time_is_summed_across_machines_but_not_tasks(run):
    half_hour_usage = [
        usage(600, 2400, job, task, machine)
        for job in (1, 2)
        for task in (0, 1)
        for machine in (5, 6)
    ]
    below_threshold_usage = [usage(601, 9000, 3, 0, 5), usage(0, 9000, 3, 0, 6)]
    result = run(
        colocation.job_colocation_pairs,
        task_usage=half_hour_usage + below_threshold_usage,
    )
    assert_rows_equal(result, [(1, 2, HOUR, 2)])


def test_outage_starts_at_first_remove_and_can_be_open_ended(run):
    event_types = {700: REMOVE, 750: REMOVE, 800: ADD, 900: REMOVE}
    result = run(
        machines.machine_outages,
        machine_events=[
            machine_event(seconds, 5, event_type)
            for seconds, event_type in event_types.items()
        ],
        task_events=[
            task_event(seconds, 1, 0, EVICT, 5)
            for seconds in (700, 700, 800, 900, 9000)
        ],
    )
    assert_rows_equal(
        result, [(5, 700 * S, 800 * S, 100 * S, 1), (5, 900 * S, None, None, 2)]
    )


def test_crash_loop_is_broken_only_by_non_fail_terminal_event(run):
    event_types = [FAIL, SCHEDULE, FAIL, SUBMIT, FAIL, EVICT, FAIL, FAIL]
    events = [
        task_event(700 + step, 1, 0, event_type, step % 4)
        for step, event_type in enumerate(event_types)
    ]
    assert_rows_equal(
        run(tasks.crash_loops, task_events=events * 2), [(1, 0, 700 * S, 704 * S, 3, 2)]
    )


def test_load_at_eviction_has_no_floating_point_residue_after_usage_ends(run):
    usage_rows = [
        usage(600, 800, 1, 0, 5, 0.3),
        usage(700, 900, 1, 1, 5, 0.6),
        usage(600, 1000, 1, 2, 5, None),
    ]
    result = run(
        evictions.load_at_eviction,
        task_usage=usage_rows,
        task_events=[task_event(seconds, 2, 0, EVICT, 5) for seconds in (850, 950)],
        machine_events=[machine_event(0, 5, ADD, 0.5)],
    )
    loads = (
        result.orderBy("time_us")
        .select("running_tasks", "cpu_load", "memory_load", "cpu_utilisation")
        .collect()
    )
    assert loads == [(2, 0.6, 0.0, 1.2), (1, 0.0, 0.0, 0.0)]


def test_capacity_timeline_has_no_floating_point_residue_after_capacity_is_removed(run):
    events = [
        machine_event(600 + machine, machine, ADD, cpus)
        for machine, cpus in enumerate([None, 0.3, 0.6])
    ]
    events += [machine_event(700, 1, REMOVE, None), machine_event(800, 2, UPDATE, 0.0)]
    timeline = (
        run(machines.cluster_capacity_timeline, machine_events=events)
        .orderBy("time_us")
        .collect()
    )
    assert [row[1:3] for row in timeline] == [
        (1, 0.0),
        (2, 0.3),
        (3, 0.3 + 0.6),
        (2, 0.6),
        (2, 0.0),
    ]


def test_terminal_event_matches_only_usage_from_same_run(run):
    at_memory_limit = {"maximum_memory_usage": 0.3, "assigned_memory_usage": 0.3}
    task_history = [
        (600, SCHEDULE, 5),
        (890, FAIL, None),
        (9000, SCHEDULE, 6),
        (9010, EVICT, 6),
        (20_000, KILL, None),
    ]
    events = [
        task_event(seconds, 1, 0, event_type, machine)
        for seconds, event_type, machine in task_history
    ]
    same_machine_history = [(700, FAIL, 5), (710, SCHEDULE, 5), (720, EVICT, 5)]
    events += [
        task_event(seconds, 2, 0, event_type, machine)
        for seconds, event_type, machine in same_machine_history
    ]
    usage_rows = [usage(600, 900, job, 0, 5, **at_memory_limit) for job in (1, 2)]

    result = run(
        contention.endings_at_memory_limit, task_events=events, task_usage=usage_rows
    )
    assert_rows_equal(
        result, [(FAIL, 2, 2, 2, 100.0), (EVICT, 2, 0, 0, None), (KILL, 1, 0, 0, None)]
    )


def test_idle_capacity_is_free_while_online_and_stranded_while_other_resource_is_saturated(
    run,
):
    events = [
        machine_event(0, 5, ADD, memory=0.5),
        machine_event(7400, 5, REMOVE, memory=0.5),
    ]
    events.append(machine_event(7600, 6, ADD, 0.3, memory=0.1))
    usage_rows = [
        usage(3600, 3900, 1, 0, 5),
        usage(6900, 7200, 1, 0, 5, canonical_memory_usage=0.5),
    ]
    result = run(
        contention.stranded_capacity,
        machine_events=events,
        task_usage=[*usage_rows, usage(7500, 7800, 1, 0, 9)],
    )
    assert_rows_equal(
        result, [(1, 3450.0, 225.0, 1650.0, 0.0), (2, 200 + 60.0, 0.0, 100 + 20.0, 0.0)]
    )


def test_slowdown_is_relative_to_per_job_baseline(run):
    samples = [(600, 1, 0.15, 1.0), (900, 1, 0.3, 3.0), (900, 2, 0.45, 7.0)]
    usage_rows = [
        usage(start, start + 300, job, 0, 5, cpu, cycles_per_instruction=cpi)
        for start, job, cpu, cpi in samples
    ]
    result = run(
        contention.slowdown_by_machine_load,
        task_usage=usage_rows,
        machine_events=[machine_event(0, 5, ADD)],
    )
    assert_rows_equal(result, [(1, 1, 0.5), (7, 2, 1.25)])


def test_eligible_machines_counts_every_machine_sharing_a_profile(run):
    attributes = [
        attribute(0, machine, "serial", str(machine)) for machine in range(1, 1001)
    ]
    constraint_rows = [
        make_task_constraint(job, GREATER_THAN, "serial", str(job))
        for job in range(150)
    ]
    constraint_rows += [
        make_task_constraint(job, LESS_THAN, "serial", "900")
        for job in range(0, 150, 2)
    ]
    result = run(
        constraints.eligible_machines,
        machine_attributes=attributes,
        task_constraints=constraint_rows,
    )
    assert_rows_equal(
        result,
        [
            (job, 0, 1, 1000 - job) if job % 2 else (job, 0, 2, 899 - job)
            for job in range(150)
        ],
    )


def test_violations_use_constraints_and_attributes_as_of_placement_time(run):
    result = run(
        constraints.constraint_violations,
        machine_attributes=[
            attribute(0, 5, "disks", "4"),
            attribute(800, 5, "disks", "4", deleted=True),
        ],
        task_constraints=[
            make_task_constraint(1, GREATER_THAN, "disks", "2"),
            make_task_constraint(1, LESS_THAN, "disks", "1", seconds=900),
        ],
        task_events=[
            task_event(seconds, 1, 0, SCHEDULE, 5) for seconds in (700, 800, 900)
        ],
    )
    assert_rows_equal(result, [(1, 0, 800 * S, 5, 1, 1)])
