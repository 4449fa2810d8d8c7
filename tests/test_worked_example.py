"""End-to-end tests of the reports and drilldowns against hand-computed results for a small synthetic trace.

Machine 1 is down for twenty minutes, machine 2 is resized and retired, and machine 3 is added last with null capacity.
Task (1, 0) fails on machine 1 and finishes on machine 2. Task (1, 1) overloads machine 1 and is evicted, with a
duplicate EVICT row. Task (2, 0) keeps running and also has a usage row on a machine it never ran on. Job 3 and
machines 7 and 9 are referenced but missing from the job and machine event logs.
"""

from concurrent.futures import ThreadPoolExecutor
from statistics import correlation, linear_regression

import pytest

from tests.comparison import assert_rows_equal
from tests.traces import (
    csv_line,
    delivered,
    job_event,
    machine_event,
    shard_path,
    task_event,
    usage,
    write_trace,
)
from tracemill.jobs import discover_jobs
from tracemill.schema import (
    ADD,
    EVICT,
    FAIL,
    FINISH,
    REMOVE,
    SCHEDULE,
    SECOND,
    SUBMIT,
    UPDATE,
)

S = SECOND
JOBS = discover_jobs()

MACHINE_LIFECYCLE = [(0, 1, ADD, 0.5), (3000, 1, REMOVE, 0.5), (4200, 1, ADD, 0.5)]
MACHINE_LIFECYCLE += [(0, 2, ADD, 0.8), (1800, 2, UPDATE, 1.2), (4800, 2, REMOVE, 1.0)]
FAILED_TASK_EVENTS = [
    (600, SUBMIT, None),
    (600, SCHEDULE, 1),
    (900, FAIL, 1),
    (910, SUBMIT, None),
    (960, SCHEDULE, 2),
]
FAILED_TASK_EVENTS += [(1500, FINISH, 2)]
EVICTED_TASK_EVENTS = [
    (600, SUBMIT, None),
    (750, SCHEDULE, 1),
    (850, EVICT, 1),
    (850, EVICT, 1),
]
ALL_REQUESTS = {"cpu_request": 0.3, "memory_request": 0.1, "disk_space_request": 0.0}
USAGE_LINE = csv_line(
    "task_usage", usage(600, 900, 8, 0, 1, 0.3, canonical_memory_usage=0.1)
)

TABLES = {
    "machine_events": [
        *(
            machine_event(*event, memory=0.4, platform_id="p")
            for event in MACHINE_LIFECYCLE
        ),
        machine_event(5400, 3, ADD, None),
    ],
    "machine_attributes": [
        {
            "time_us": ts * S,
            "machine_id": machine,
            "attribute_name": "k",
            "attribute_value": value,
            "attribute_deleted": not value,
        }
        for ts, machine, value in [
            (0, 1, "a"),
            (700, 1, "a"),
            (800, 1, "b"),
            (900, 1, None),
            (0, 7, "a"),
        ]
    ],
    "job_events": [
        job_event(
            600, 1, SUBMIT, user_hash="u", scheduling_class=0, logical_job_name="x"
        ),
        job_event(1500, 1, FINISH, scheduling_class=0),
        job_event(
            800, 2, SUBMIT, user_hash="v", scheduling_class=1, logical_job_name="x"
        ),
    ],
    "task_events": [
        *(
            task_event(ts, 1, 0, code, machine, scheduling_class=0, **ALL_REQUESTS)
            for ts, code, machine in FAILED_TASK_EVENTS
        ),
        *(
            task_event(ts, 1, 1, code, machine, scheduling_class=0, cpu_request=0.625)
            for ts, code, machine in EVICTED_TASK_EVENTS
        ),
        task_event(
            1200, 2, 0, SCHEDULE, 2, scheduling_class=1, priority=9, cpu_request=0.1
        ),
        task_event(700, 3, 0, SCHEDULE, 9),
    ],
    "task_usage": [
        usage(
            600,
            900,
            1,
            0,
            1,
            0.3,
            canonical_memory_usage=0.1,
            assigned_memory_usage=0.2,
        ),
        usage(
            1200,
            1500,
            1,
            0,
            2,
            0.1,
            canonical_memory_usage=0.3,
            assigned_memory_usage=0.2,
        ),
        usage(750, 900, 1, 1, 1, 0.4),
        usage(1200, 1800, 2, 0, 2, 0.3),
        usage(1000, 1100, 2, 0, 1, 0.3),
    ],
    "shard_lines": [
        *delivered(
            shard_path("task_usage", 0),
            2,
            [USAGE_LINE, USAGE_LINE.replace("0.3", "much")],
        ),
        *delivered(shard_path("task_usage", 2), 1, ["cut"]),
        *delivered(shard_path("task_usage", 2), 3, [USAGE_LINE]),
    ],
}

CPU_REQUESTED = [0.3, 0.625, 0.1]
CPU_USED = [0.2, 0.4, 0.3]

EXPECTED_REPORTS = {
    "machine_load_segments": [
        ("cpu", 1, 600 * S, 750 * S, 1, 0.3, 0.6),
        ("cpu", 1, 750 * S, 900 * S, 2, 0.7, 1.4),
        ("cpu", 1, 900 * S, 1000 * S, 0, 0.0, 0.0),
        ("cpu", 1, 1000 * S, 1100 * S, 1, 0.3, 0.6),
        ("cpu", 2, 1200 * S, 1500 * S, 2, 0.4, 0.4),
        ("cpu", 2, 1500 * S, 1800 * S, 1, 0.3, 0.3),
        ("mem", 1, 600 * S, 900 * S, 1, 0.1, 0.25),
        ("mem", 2, 1200 * S, 1500 * S, 1, 0.3, 0.75),
    ],
    "machine_hourly_utilisation": [
        (1, 0, 400 * S, 0.05, 0.7, 0.1),
        (2, 0, 600 * S, 210 / 3600, 0.4, 210 / 3600),
    ],
    "machine_overload_episodes": [("cpu", 1, 750 * S, 900 * S, 1.4, 2)],
    "machine_overcommit": [
        (1, 2, 0.925, 0.5, 100 * S),
        (2, 2, 0.4, 1.0, 0),
        (9, 1, 0.0, None, None),
    ],
    "cluster_usage_timeline": [
        (600 * S, 0.5, 0.1, 2, 1, 0.5 / 12),
        (900 * S, 0.1, 0.0, 1, 1, 0.6 / 12),
        (1200 * S, 0.4, 0.3, 2, 1, 1.0 / 12),
        (1500 * S, 0.3, 0.0, 1, 1, 1.3 / 12),
    ],
    "job_summary": [
        (1, 600 * S, 1500 * S, FINISH, 2, 2, 1, 1, 180.0),
        (2, 800 * S, None, None, 1, 1, 0, 0, 210.0),
        (3, None, None, None, 1, 1, 0, 0, 0.0),
    ],
    "recurring_job_drift": [("x", 2, 2, 200 * S, 210.0, 210 / 180)],
    "job_rightsizing": [
        (1, "cpu", 0.625, 3, 0.4, 0.4, 0, 0.225),
        (1, "mem", 0.1, 2, 0.3, 0.3, 1, -0.2),
        (2, "cpu", 0.1, 2, 0.3, 0.3, 2, -0.2),
    ],
    "task_request_and_usage": [
        (1, 0, 0.3, 0.1, 0.0, 0.2, 0.2, None, 0.2),
        (1, 1, 0.625, None, None, 0.4, None, None, 0.4),
        (2, 0, 0.1, None, None, 0.3, None, None, 0.3),
    ],
    "request_usage_correlation": [
        (
            "cpu",
            3,
            1,
            correlation(CPU_REQUESTED, CPU_USED),
            0.5,
            *linear_regression(CPU_REQUESTED, CPU_USED),
        ),
        ("mem", 1, 1, None, None, None, None),
    ],
    "cpu_by_attempt_outcome": [
        (FAIL, 1, 1, 90.0, 90 / 390),
        (FINISH, 1, 1, 30.0, 30 / 390),
        (EVICT, 1, 1, 60.0, 60 / 390),
        (None, 2, 1, 210.0, 210 / 390),
    ],
    "user_resource_share": [
        ("v", 1, 210.0, 0.0, 210 / 390, 210 / 390),
        ("u", 1, 180.0, 120.0, 180 / 390, 1.0),
    ],
    "dangling_references": [
        ("task_job", 12, 1, 1),
        ("task_machine", 9, 1, 1),
        ("usage_machine", 5, 0, 0),
        ("attribute_machine", 5, 1, 1),
        ("usage_task", 5, 0, 0),
        ("constraint_task", 0, 0, 0),
    ],
    "usage_outside_attempts": [(2, 0, 1, 1, 1000 * S, 1100 * S)],
    "machine_shape_rollup": [
        *((3, "p", cpus, 0.4, 1, cpus, 0.4) for cpus in (0.5, 0.8)),
        *((2, "p", cpus, None, 1, cpus, 0.4) for cpus in (0.5, 0.8)),
        (1, "p", None, None, 2, 1.3, 0.8),
        (0, None, None, None, 2, 1.3, 0.8),
    ],
    "machine_state_durations": [
        (1, 3600 * S, 1200 * S, 0, 0.75),
        (2, 4200 * S, 0, 600 * S, 1.0),
        (3, 0, 0, 0, None),
    ],
    "machine_capacity_epochs": [
        (1, 0, 600 * S, 4800 * S, 0.5, 3000 * S, 1200 * S),
        (2, 0, 600 * S, 1800 * S, 0.8, 1200 * S, 0),
        (2, 1, 1800 * S, 4800 * S, 1.2, 3000 * S, 0),
    ],
    "hourly_power_lost": [
        (0, 4620.0, 300.0, 30_000 / 4620),
        (1, 2040.0, 300.0, 30_000 / 2040),
    ],
    "machine_attribute_history": [
        (1, "k", 0, 800 * S, "a"),
        (1, "k", 800 * S, 900 * S, "b"),
        (7, "k", 0, None, "a"),
    ],
    "cluster_capacity_timeline": [
        (0, 2, 1.3, 0.8),
        (1800 * S, 2, 1.7, 0.8),
        (3000 * S, 1, 1.2, 0.4),
        (4200 * S, 2, 1.7, 0.8),
        (4800 * S, 1, 0.5, 0.4),
        (5400 * S, 2, 0.5, 0.4),
    ],
    "task_event_history": [
        *(
            (
                1,
                task,
                seq,
                ts * S,
                code,
                machine,
                (ts - events[seq - 2][0]) * S if seq > 1 else None,
            )
            for task, events in enumerate([FAILED_TASK_EVENTS, EVICTED_TASK_EVENTS])
            for seq, (ts, code, machine) in enumerate(events, start=1)
        ),
        (2, 0, 1, 1200 * S, SCHEDULE, 2, None),
        (3, 0, 1, 700 * S, SCHEDULE, 9, None),
    ],
    "task_attempts": [
        (1, 0, 1, 1, 600 * S, 900 * S, FAIL),
        (1, 0, 2, 2, 960 * S, 1500 * S, FINISH),
        (1, 1, 1, 1, 750 * S, 850 * S, EVICT),
        (2, 0, 1, 2, 1200 * S, None, None),
        (3, 0, 1, 9, 700 * S, None, None),
    ],
    "task_transition_matrix": [
        (SUBMIT, SCHEDULE, 3, 1.0, 200 * S / 3, 150 * S, 0),
        (SCHEDULE, EVICT, 1, 1 / 3, 100 * S, 100 * S, 0),
        (SCHEDULE, FAIL, 1, 1 / 3, 300 * S, 300 * S, 0),
        (SCHEDULE, FINISH, 1, 1 / 3, 540 * S, 540 * S, 0),
        (FAIL, SUBMIT, 1, 1.0, 10 * S, 10 * S, 0),
    ],
    "scheduling_delay": [(0, 3, 200 * S / 3, 50 * S, 150 * S, 150 * S, 150 * S)],
    "pending_queue_timeline": [
        (600 * S, 1, 1, 0),
        (900 * S, 0, 1, 2),
        (1200 * S, 0, 3, 1),
        (1500 * S, 0, 2, 2),
    ],
    "recovery_by_cause": [
        (FAIL, "other_machine", 1, 60 * S, 60 * S, 0),
        (EVICT, "none", 1, None, None, 0),
    ],
    "eviction_survival": [(0, 1, 1, 3, 2 / 3)],
    "eviction_probability_cube": [
        *((*cell, 2, 1, 0.5) for cell in [(0, 0), (0, None), (None, 0)]),
        *((*cell, 1, 0, 0.0) for cell in [(1, 9), (1, None), (None, 9)]),
        (None, None, 3, 1, 1 / 3),
    ],
    "top_evicting_machines": [(0, 1, 1, 1, 1.0)],
    "load_at_eviction": [(1, 1, 850 * S, 1, 2, 0.7, 0.1, 0.5, 1.4)],
    "eviction_rate_by_utilisation": [
        *(
            ("cpu", band, seconds / 3600, 0, 0.0)
            for band, seconds in {0: 100, 3: 300, 4: 300, 6: 250}.items()
        ),
        ("cpu", 10, 150 / 3600, 2, 48.0),
        ("mem", 2, 300 / 3600, 2, 24.0),
        ("mem", 7, 300 / 3600, 0, 0.0),
    ],
    "load_eviction_correlation": [(1, 2, 2, 1.0), (2, 2, 0, None)],
    "shard_inventory": [
        ("task_usage", 0, 1, 2, 2, True, False),
        ("task_usage", 1, 0, None, None, False, False),
        ("task_usage", 2, 2, 1, 1, False, True),
    ],
}

EXPECTED_DRILLDOWNS = {
    "first_machine_capacity": [(1, 0.5), (2, 0.8)],
    "mean_machine_capacity": [(1, 0.5, 0.4), (2, 1.0, 0.4), (3, None, None)],
    "last_machine_event": [(5400 * S, 3, ADD)],
    "machine_event_history": [
        *(
            (machine, i % 3 + 1, ts * S, code, cpus, 0.4)
            for i, (ts, machine, code, cpus) in enumerate(MACHINE_LIFECYCLE)
        ),
        (3, 1, 5400 * S, ADD, None, None),
    ],
    "machine_state_spans": [
        (1, 600 * S, 3000 * S, 2400 * S, "on"),
        (1, 3000 * S, 4200 * S, 1200 * S, "maintenance"),
        (1, 4200 * S, 5400 * S, 1200 * S, "on"),
        (2, 600 * S, 1800 * S, 1200 * S, "on"),
        (2, 1800 * S, 4800 * S, 3000 * S, "on"),
        (2, 4800 * S, 5400 * S, 600 * S, "retired"),
    ],
    "machine_downtime_epochs": [
        (1, 0, 0.5, 0, 1200 * S),
        (2, 0, 0.8, 1200 * S, 0),
        (2, 1, 1.2, 3000 * S, -3000 * S),
    ],
    "machine_power_lost": [(1, 100 * 1200 / 4200), (2, 0.0)],
    "eviction_log": [(1, 1, 850 * S, 1)],
    "cumulative_evictions": [(850 * S, 2, 2)],
    "evicting_machines": [(1, 0.5, 0.4)],
    "evictions_per_placement": [(1, 2, 2, 1.0), (2, 2, 0, 0.0), (3, 0, 0, None)],
    "peak_utilisation": [
        (1, "cpu", 0.7, 0.5, 1.4),
        (1, "mem", 0.1, 0.4, 0.25),
        (2, "cpu", 0.4, 1.0, 0.4),
        (2, "mem", 0.3, 0.4, 0.75),
    ],
    "evictions_per_segment": [
        (1, 600 * S, 750 * S, 0.3, 0),
        (1, 750 * S, 900 * S, 0.7, 2),
        (1, 900 * S, 1000 * S, 0.0, 0),
        (1, 1000 * S, 1100 * S, 0.3, 0),
        (2, 1200 * S, 1500 * S, 0.4, 0),
        (2, 1500 * S, 1800 * S, 0.3, 0),
    ],
    "job_load_curve": [
        (1, 600 * S, 750 * S, 1, 0.3),
        (1, 750 * S, 900 * S, 2, 0.7),
        (1, 900 * S, 1200 * S, 0, 0.0),
        (1, 1200 * S, 1500 * S, 1, 0.1),
        (2, 1000 * S, 1100 * S, 1, 0.3),
        (2, 1100 * S, 1200 * S, 0, 0.0),
        (2, 1200 * S, 1800 * S, 1, 0.3),
    ],
    "eviction_curve_within_capacity": [
        ("cpu", 0.0, 0, 0),
        ("cpu", 0.6, 0, 0),
        ("mem", 0.25, 2, 2),
    ],
    "placements_and_failures": [
        (1, 0, 600 * S, SCHEDULE, 1),
        (1, 0, 900 * S, FAIL, 1),
        (1, 0, 960 * S, SCHEDULE, 2),
        (1, 1, 750 * S, SCHEDULE, 1),
        (2, 0, 1200 * S, SCHEDULE, 2),
        (3, 0, 700 * S, SCHEDULE, 9),
    ],
    "task_transitions": [
        (1, 0, 600 * S, SUBMIT, SCHEDULE, 0, None, 1, None),
        (1, 0, 600 * S, SCHEDULE, FAIL, 300 * S, 1, 1, False),
        (1, 0, 900 * S, FAIL, SUBMIT, 10 * S, 1, None, None),
        (1, 0, 910 * S, SUBMIT, SCHEDULE, 50 * S, None, 2, None),
        (1, 0, 960 * S, SCHEDULE, FINISH, 540 * S, 2, 2, False),
        (1, 1, 600 * S, SUBMIT, SCHEDULE, 150 * S, None, 1, None),
        (1, 1, 750 * S, SCHEDULE, EVICT, 100 * S, 1, 1, False),
    ],
    "recovery_delay_by_hour": [(0, 1, 60 * S, 0.0, 60 * S, 60 * S)],
    "moves_by_machine": [(1, 1, 1, 100.0)],
    "delivered_usage": [
        (shard_path("task_usage", 0), n, 8, 0, cpu, 0.1, None)
        for n, cpu in [(1, 0.3), (2, None)]
    ],
    "requested_and_used": [
        (1, 0, "cpu", 0.3, 0.2),
        (1, 0, "mem", 0.1, 0.2),
        (1, 1, "cpu", 0.625, 0.4),
        (2, 0, "cpu", 0.1, 0.3),
    ],
    "request_errors": [
        (1, "cpu", -0.1625, 0.1625, ((0.1**2 + 0.225**2) / 2) ** 0.5, 0.6 / 0.925, 0),
        (1, "mem", 0.1, 0.1, 0.1, 2.0, 1),
        (2, "cpu", 0.2, 0.2, 0.2, 3.0, 1),
    ],
    "request_buckets": [(0.3, 1, 0.3, 0.3), (0.625, 1, 0.62, 0.63), (0.1, 1, 0.1, 0.1)],
    "usage_per_grant": [(0.2, 2, 0.2, 0.1)],
    "cpu_time_per_rate": [(0.3, 300.0), (0.1, 30.0), (0.4, 60.0)],
    "complete_task_events": [
        (1, 0, ts * S, code, machine, 0, 0.3, 0.1, 0.0)
        for ts, code, machine in FAILED_TASK_EVENTS
        if machine
    ],
    "events_per_priority": [(0, 0, 10), (1, 9, 1), (None, 0, 1)],
    "events_per_type": [
        *(("machine", code, n) for code, n in {ADD: 4, REMOVE: 2, UPDATE: 1}.items()),
        *(("job", code, n) for code, n in {SUBMIT: 2, FINISH: 1}.items()),
        *(
            ("task", code, n)
            for code, n in {
                SUBMIT: 3,
                SCHEDULE: 5,
                EVICT: 2,
                FAIL: 1,
                FINISH: 1,
            }.items()
        ),
    ],
    "class_distribution_series": [
        ("job", '{"classes":[0,1],"counts":[1,1]}'),
        ("task", '{"classes":[null,0,1],"counts":[1,2,1]}'),
    ],
    "evicted_tasks_per_job": [(0, 1, 1)],
    "machines_per_job": [(1, 2), (2, 1), (3, 1)],
    "jobs_placed_repeatedly": [(1, 3, True)],
    "job_size_histogram": [(1, 2), (2, 1)],
}
EXPECTED = EXPECTED_REPORTS | EXPECTED_DRILLDOWNS


@pytest.fixture(scope="module")
def trace(tmp_path_factory):
    return write_trace(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def worked(spark, trace):
    """Yield a future per job. Jobs run concurrently because query planning dominates on tables this small."""

    def assert_job_output(name):
        assert_rows_equal(JOBS[name](spark, trace), EXPECTED[name])

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(assert_job_output, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(worked, name):
    worked[name].result()


def test_completeness_counts_nulls_but_not_zeros(spark, trace):
    rows = JOBS["field_completeness"](spark, trace).collect()
    assert ("task_events", "machine_id", False, 12, 3, 25.0) in rows
    assert ("task_events", "disk_space_request", False, 12, 6, 50.0) in rows
    assert ("task_constraints", "job_id", True, 0, 0, None) in rows


def test_straggler_exceeds_twice_median_duration_of_at_least_five_runs(spark, tmp_path):
    durations_by_job = {1: [10, 20, 30, 60, 61], 2: [10, 10, 10, 900]}
    runs = [
        (job, task, seconds)
        for job, durations in durations_by_job.items()
        for task, seconds in enumerate(durations)
    ]
    events = [task_event(600, job, task, SCHEDULE) for job, task, _ in runs]
    events += [
        task_event(600 + seconds, job, task, FINISH) for job, task, seconds in runs
    ]
    assert_rows_equal(
        JOBS["job_stragglers"](spark, write_trace(tmp_path, task_events=events)),
        [(1, 4, 61 * S, 30 * S)],
    )
