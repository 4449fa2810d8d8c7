"""Test the standard analyses on a small trace with hand-computed results, and on edge cases."""

import json
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal
from tests.traces import (
    csv_line,
    job_event,
    machine_event,
    task_event,
    usage,
    write_trace,
)
from tracemill.plans import (
    capacity,
    classes,
    exports,
    pressure,
    recovery,
    requests,
    spread,
)
from tracemill.schema import (
    ADD,
    AFTER_TRACE,
    EVICT,
    FAIL,
    REMOVE,
    SCHEDULE,
    SUBMIT,
    UPDATE,
)
from tracemill.sources.results import ResultStore


def make_task_lifecycle(job_id, task_index, scheduling_class, cpu_request, *events):
    task_fields = {"scheduling_class": scheduling_class, "cpu_request": cpu_request}
    return [
        task_event(seconds, job_id, task_index, event_type, machine_id, **task_fields)
        for seconds, event_type, machine_id in events
    ]


EXAMPLE_TRACE = {
    "machine_events": [
        machine_event(0, 1, ADD, 0.5),
        machine_event(700, 1, REMOVE, 0.5),
        machine_event(800, 1, ADD, 0.5),
        machine_event(0, 2, ADD, 0.25),
        machine_event(1000, 2, UPDATE, 1.0),
        machine_event(1300, 2, REMOVE, 1.0),
        machine_event(1600, 2, ADD, 1.0),
        machine_event(900, 3, ADD, 0.5),
        machine_event(1400, 3, REMOVE, 0.5),
        machine_event(0, 4, ADD, None),
    ],
    "task_events": [
        *make_task_lifecycle(
            10, 0, 0, 0.125, (600, SUBMIT, None), (610, SCHEDULE, 1), (650, FAIL, 1)
        ),
        *make_task_lifecycle(10, 0, 0, 0.125, (680, SCHEDULE, 2), (720, EVICT, 2)),
        *make_task_lifecycle(
            10, 1, 0, 0.125, (620, SCHEDULE, 1), (640, EVICT, 1), (660, SCHEDULE, 1)
        ),
        *make_task_lifecycle(10, 1, 0, 0.125, (670, FAIL, 1), (680, SCHEDULE, 1)),
        *make_task_lifecycle(
            20, 0, 1, 0.5, (605, SCHEDULE, 2), (615, EVICT, 2), (700, SCHEDULE, 2)
        ),
        *make_task_lifecycle(30, 0, 2, None, (910, SCHEDULE, 3)),
    ],
    "job_events": [
        job_event(600, 10, SUBMIT, scheduling_class=0),
        job_event(610, 10, SCHEDULE, scheduling_class=0),
        job_event(600, 20, SUBMIT, scheduling_class=1),
        job_event(900, 30, SUBMIT, scheduling_class=2),
    ],
    "task_usage": [
        usage(610, 650, 10, 0, 1, 0.125),
        usage(620, 640, 10, 1, 1, 0.25),
        usage(660, 670, 10, 1, 1, 0.125),
        usage(680, 720, 10, 0, 2, 0.125),
        usage(700, 740, 20, 0, 2, 0.25),
        usage(910, 950, 30, 0, 3, 0.0625),
    ],
}


def make_class_count_rows(jobs, tasks):
    return [
        (entity, *row)
        for entity, counts in (("job", jobs), ("task", tasks))
        for row in enumerate(counts)
    ]


def make_cpu_eviction_rows(*eviction_counts):
    buckets = (0.0, 0.154, 0.25, 0.308, 0.462, 0.75)
    return [
        ("cpu", bucket, eviction_counts[i], sum(eviction_counts[: i + 1]))
        for i, bucket in enumerate(buckets)
    ]


EXPECTED_RESULTS = {
    capacity.run_cpu_distribution: [(0.25, 1), (0.5, 2)],
    capacity.run_power_lost: [(100 * 350 / 1450,)],
    capacity.run_power_lost_as_written: [(100 * 0.8125 / 2.25,)],
    classes.run_class_distribution: make_class_count_rows(
        jobs=(1, 1, 1), tasks=(2, 1, 1)
    ),
    classes.run_class_distribution_as_written: make_class_count_rows(
        jobs=(2, 1, 1), tasks=(10, 3, 1)
    ),
    classes.run_eviction_probability: [(0, 2, 2, 1.0), (1, 1, 1, 1.0), (2, 0, 1, 0.0)],
    classes.run_eviction_probability_as_written: [
        (0, 2, 10, 0.2),
        (1, 1, 3, 0.3333),
        (2, 0, 1, 0.0),
    ],
    spread.run_job_spread: [(2, 1)],
    spread.run_job_spread_as_written: [(1, 1), (2, 1)],
    requests.run_usage_per_request: [
        ("cpu", 0.12, 0.15625, 0.03125),
        ("cpu", 0.5, 0.25, 0.0),
    ],
    requests.run_usage_per_request_exact: [
        ("cpu", 0.125, 0.15625, 0.03125),
        ("cpu", 0.5, 0.25, 0.0),
    ],
    requests.run_usage_per_request_rounded: [
        ("cpu", None, 0.06, 0.0),
        ("cpu", 0.13, 0.16, 0.03),
        ("cpu", 0.5, 0.25, 0.0),
        ("mem", None, None, None),
        ("disk", None, None, None),
    ],
    pressure.run_evictions_by_utilisation: make_cpu_eviction_rows(0, 0, 1, 1, 0, 0),
    pressure.run_evictions_by_utilisation_as_written: make_cpu_eviction_rows(
        0, 0, 1, 0, 0, 0
    ),
    recovery.run_failure_recovery: [(2, 20e6, 10e6, 10_000_000, 30_000_000, 1, 50.0)],
    recovery.run_failure_recovery_as_written: [
        (4, 15e6, 5e6, 10_000_000, 20_000_000, 0, 0.0)
    ],
}


@pytest.fixture(scope="module")
def worked_csv_trace(tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    for log_name, rows in EXAMPLE_TRACE.items():
        (root / log_name).mkdir()
        for shard in range(2):
            csv_text = "".join(csv_line(log_name, row) + "\n" for row in rows[shard::2])
            (root / log_name / f"part-0000{shard}-of-00002.csv").write_text(csv_text)
    return str(root)


def read_stored_objects(result_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(result_dir.glob("version=1/part-*"))
        for line in file.open()
    ]


@pytest.mark.parametrize("run", EXPECTED_RESULTS, ids=lambda run: run.__name__)
def test_analysis_of_csv_shards_matches_expected_results(spark, worked_csv_trace, run):
    assert_rows_equal(run(spark, worked_csv_trace), EXPECTED_RESULTS[run])


def test_results_are_stored_by_name_and_sorted_ascending(spark, small_trace, tmp_path):
    classes.run_class_distribution(spark, small_trace, str(tmp_path))
    pressure.run_evictions_by_utilisation(spark, small_trace, str(tmp_path))

    assert ResultStore(spark, str(tmp_path)).names() == [
        "q3_class_distribution",
        "q7_evictions_by_utilisation",
    ]
    class_keys = [
        (row["entity"], row["scheduling_class"])
        for row in read_stored_objects(tmp_path / "q3_class_distribution")
    ]
    assert class_keys == [
        (entity, scheduling_class)
        for entity in ("job", "task")
        for scheduling_class in (None, 0, 1, 2, 3)
    ]
    utilisation_keys = [
        (row["resource"], row["utilisation"])
        for row in read_stored_objects(tmp_path / "q7_evictions_by_utilisation")
    ]
    assert len(utilisation_keys) > 1000 and utilisation_keys == sorted(utilisation_keys)


def test_exports_write_single_json_object_keyed_by_resource(
    spark, worked_csv_trace, tmp_path
):
    exports.export_usage_series(spark, worked_csv_trace, str(tmp_path))
    exports.export_eviction_curve(spark, worked_csv_trace, str(tmp_path))

    (series,) = read_stored_objects(tmp_path / "usage_series")
    assert series["cpu"] == {
        "values": [0.12, 0.5],
        "avg": [0.15625, 0.25],
        "std": [0.03125, 0.0],
    }
    (curves,) = read_stored_objects(tmp_path / "eviction_curve")
    assert curves["cpu"]["resource_percent_usage"] == [
        0.0,
        0.154,
        0.25,
        0.308,
        0.462,
        0.75,
    ]
    assert curves["cpu"]["cumulative_freq"] == [0, 0, 1, 2, 2, 2]


def test_legacy_power_lost_is_null_when_newest_machine_has_one_event(spark, tmp_path):
    events = [
        machine_event(0, 1, ADD),
        machine_event(700, 1, REMOVE),
        machine_event(800, 2, ADD),
    ]
    assert_rows_equal(
        capacity.run_power_lost_as_written(
            spark, write_trace(tmp_path, machine_events=events)
        ),
        [(None,)],
    )


def test_eviction_on_boundary_is_assigned_to_later_segment(spark, tmp_path):
    trace = write_trace(
        tmp_path,
        machine_events=[machine_event(0, 1, ADD, 0.5)],
        task_usage=[usage(600, 700, 1, 0, 1, 0.25), usage(700, 800, 1, 0, 1, 0.75)],
        task_events=[
            task_event(seconds, 1, 0, EVICT, 1) for seconds in (600, 700, 700, 800)
        ],
    )
    assert_rows_equal(
        pressure.run_evictions_by_utilisation(spark, trace),
        [("cpu", 0.5, 1, 1), ("cpu", 1.5, 2, 3)],
    )
    assert_rows_equal(
        exports.export_eviction_curve(spark, trace), [("cpu", [0.5], [1], 2)]
    )


def test_recovery_counts_only_last_failure_before_schedule_event(spark, tmp_path):
    events = make_task_lifecycle(
        1,
        0,
        0,
        None,
        (610, FAIL, 9),
        (620, FAIL, 9),
        (620, FAIL, 10),
        (650, SCHEDULE, 9),
        (650, FAIL, 9),
    )
    result_df = recovery.run_failure_recovery(
        spark, write_trace(tmp_path, task_events=events)
    )
    assert_rows_equal(result_df, [(1, 30e6, 0.0, 30_000_000, 30_000_000, 0, 0.0)])


def test_legacy_failure_recovery_handles_delay_sum_exceeding_64_bits(spark, tmp_path):
    schedule_events = [task_event(0, job_id, 1, SCHEDULE, 1) for job_id in range(3)]
    fail_events = [
        {**event, "time_us": AFTER_TRACE, "event_type": FAIL}
        for event in schedule_events
    ]
    result_df = recovery.run_failure_recovery_as_written(
        spark, write_trace(tmp_path, task_events=schedule_events + fail_events)
    )
    assert_rows_equal(
        result_df, [(3, float(AFTER_TRACE), 0.0, AFTER_TRACE, AFTER_TRACE, 0, 0.0)]
    )
