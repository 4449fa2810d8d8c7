"""Tests that models score the expected rows, beat simple baselines on held-out data and avoid data leakage."""

import random
from importlib.resources import files

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.traces import (
    LAST_WINDOW_US,
    OddTrace,
    machine_event,
    task_event,
    usage,
    write_trace,
)
from tracemill.learning.anomalies import learn_machine_anomalies
from tracemill.learning.forecast import learn_machine_load_forecast
from tracemill.learning.linear import ConvergenceWarning
from tracemill.learning.risks import learn_eviction_risk, learn_job_failure
from tracemill.learning.workload import learn_task_profiles, learn_usage_from_request
from tracemill.schema import ADD, EVICT, FAIL, FIVE_MINUTES, LOST, SCHEDULE, SUBMIT
from tracemill.sources.logs import read_log

pytestmark = pytest.mark.filterwarnings(
    "error::tracemill.learning.linear.ConvergenceWarning"
)

# Each model's output column and its maximum allowed value.
OUTPUTS = {
    learn_usage_from_request: ("predicted", np.finfo(float).max),
    learn_eviction_risk: ("risk", 1),
    learn_job_failure: ("risk", 1),
    learn_task_profiles: ("profile", 3),
    learn_machine_load_forecast: ("forecast", np.finfo(float).max),
}


def compute_roc_auc(labels, scores, weight=1.0):
    by_score = (
        pd.DataFrame({"hits": weight * labels, "misses": weight * ~labels})
        .groupby(scores)
        .sum()
    )
    negatives_below = by_score.misses.cumsum() - by_score.misses / 2
    return (
        (negatives_below * by_score.hits).sum()
        / by_score.hits.sum()
        / by_score.misses.sum()
    )


@pytest.fixture(scope="module")
def held_out_trace(tmp_path_factory):
    """Write a trace whose only job is held out, leaving the training set empty."""
    events = [
        task_event(600 + event_type, 5, 0, event_type, cpu_request=0.5)
        for event_type in (SUBMIT, SCHEDULE, FAIL)
    ]
    usage_rows = [
        usage(start, start + 300, 5, 0, 1, canonical_memory_usage=0.5)
        for start in (600, 900)
    ]
    return write_trace(
        tmp_path_factory.mktemp("held"),
        task_events=events,
        job_events=events,
        task_usage=usage_rows,
    )


@pytest.mark.parametrize("trace", ["odd_trace", "held_out_trace", "empty_trace"])
@pytest.mark.parametrize("model", OUTPUTS, ids=lambda model: model.__name__)
def test_every_example_gets_a_valid_prediction(spark, request, model, trace):
    root = request.getfixturevalue(trace)
    column, max_value = OUTPUTS[model]
    result_df = model(spark, root)
    sql_path = (
        files("tracemill.learning")
        / "sql"
        / f"{model.__name__.removeprefix('learn_')}_examples.sql"
    )

    assert_matches_sql(result_df.drop(column), sql_path.read_text(), root)
    assert all(0 <= row[column] <= max_value for row in result_df.collect())


def test_usage_prediction_beats_mean_baseline(spark, large_trace):
    tasks = learn_usage_from_request(spark, large_trace).toPandas()
    held_out = tasks[tasks.held_out]

    def compute_macro_mae(prediction):
        return (
            (held_out.cpu_used - prediction)
            .abs()
            .groupby(held_out.job_id)
            .mean()
            .mean()
        )

    assert compute_macro_mae(held_out.predicted) < 0.7 * compute_macro_mae(
        tasks[~tasks.held_out].cpu_used.mean()
    )


def test_eviction_risk_meets_auc_threshold_on_held_out_runs(spark, large_trace):
    held_out = learn_eviction_risk(spark, large_trace).where("held_out").toPandas()
    assert (
        compute_roc_auc(
            held_out.evicted,
            held_out.risk,
            1 / held_out.groupby("job_id").risk.transform("size"),
        )
        > 0.7
    )


def test_failure_risk_meets_auc_threshold_on_held_out_jobs(spark, large_trace):
    held_out = learn_job_failure(spark, large_trace).where("held_out").toPandas()
    assert compute_roc_auc(held_out.failed, held_out.risk) > 0.7


def compute_mse_ratio_to_baseline(spark, trace):
    windows = learn_machine_load_forecast(spark, trace).toPandas()
    lagged = windows.assign(window_start_us=windows.window_start_us + FIVE_MINUTES)
    held_out = windows[windows.held_out].merge(
        lagged, on=["machine_id", "window_start_us"], suffixes=("", "_before")
    )
    return ((held_out.cpu_load - held_out.forecast) ** 2).mean() / (
        (held_out.cpu_load - held_out.cpu_load_before) ** 2
    ).mean()


def test_forecast_beats_persistence_baseline(spark, large_trace):
    assert compute_mse_ratio_to_baseline(spark, large_trace) < 0.85


@pytest.mark.parametrize(
    "moved_by", ["job_id", "machine_id", "job_id, task_index, start_us"]
)
def test_forecast_beats_baseline_with_skewed_machine_ids(
    spark, large_trace, tmp_path, moved_by
):
    skewed_machine_id = F.expr(f"if(pmod(hash({moved_by}), 3) = 0, 1, machine_id)")
    skewed_df = read_log(spark, large_trace, "task_usage").withColumn(
        "machine_id", skewed_machine_id
    )
    skewed_df.write.parquet(str(tmp_path / "task_usage.parquet"))
    assert compute_mse_ratio_to_baseline(spark, str(tmp_path)) < 1


def test_forecast_is_robust_to_heavily_duplicated_row(spark, large_trace, tmp_path):
    usage_df = read_log(spark, large_trace, "task_usage")
    early_row_df = usage_df.where(
        "cpu_rate > 0 AND start_us = 9000000000 AND end_us > start_us"
    ).limit(1)
    duplicates_df = early_row_df.withColumn(
        "copy", F.expr("explode(sequence(1, 100000))")
    ).drop("copy")
    usage_df.unionByName(duplicates_df).write.parquet(
        str(tmp_path / "task_usage.parquet")
    )
    assert compute_mse_ratio_to_baseline(spark, str(tmp_path)) < 0.85


@pytest.fixture(scope="module")
def outlier_trace(tmp_path_factory):
    """Write a trace of typical tasks, many with identical usage, plus two outliers that dominate the variance."""
    rng = random.Random(0)
    points = (
        [(rng.random() / 8, rng.random() / 8) for _ in range(400)]
        + [(0.01, 0.01)] * 200
        + [(4, 4), (60, 60)]
    )
    rows = [
        usage(600, 900, 1, n, 1, cpu, canonical_memory_usage=memory)
        for n, (cpu, memory) in enumerate(points)
    ]
    return write_trace(tmp_path_factory.mktemp("outliers"), task_usage=rows)


@pytest.mark.parametrize("trace", ["large_trace", "outlier_trace"])
def test_profile_clusters_are_compact_and_ordered_by_usage(spark, request, trace):
    tasks = learn_task_profiles(spark, request.getfixturevalue(trace)).toPandas()
    points = tasks[["cpu_used", "memory_used"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(tasks.profile).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == tasks.profile).mean() > 0.99
    assert (
        squared_distances[np.arange(len(tasks)), tasks.profile].sum()
        < 0.4 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "model, log, is_held_out, change",
    [
        (
            learn_usage_from_request,
            "task_usage",
            lambda row: row["job_id"] % 5 == 0,
            {"cpu_rate": 0.9},
        ),
        (
            learn_job_failure,
            "job_events",
            lambda row: row["job_id"] % 5 == 0,
            {"event_type": FAIL},
        ),
        (
            learn_machine_load_forecast,
            "task_usage",
            lambda row: row["start_us"] >= LAST_WINDOW_US,
            {"cpu_rate": 0.9},
        ),
    ],
    ids=["usage", "job_failure", "forecast"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_trace, tmp_path, model, log, is_held_out, change
):
    def is_outcome(row):
        return row.get("cpu_rate") is not None or row.get("event_type") in range(
            EVICT, LOST + 1
        )

    tables = OddTrace(seed=1).tables()
    tables[log] = [
        row | change if is_held_out(row) and is_outcome(row) else row
        for row in tables[log]
    ]
    before, after = (
        sorted(model(spark, root).collect())
        for root in (odd_trace, write_trace(tmp_path, **tables))
    )

    assert [row[:-1] for row in before] != [row[:-1] for row in after]
    assert [row[-1] for row in before] == pytest.approx(
        [row[-1] for row in after], rel=1e-9
    )


def test_held_out_labels_and_future_machine_capacity_do_not_leak_into_eviction_risk(
    spark, tmp_path
):
    def predict_risks(name, held_out_end_type, future_cpus):
        events = []
        for job in range(60):
            end_type = (
                held_out_end_type if job % 5 == 0 else (EVICT, FAIL)[job % 3 == 0]
            )
            events += [
                task_event(700, job, 0, SCHEDULE, 1, priority=job % 3),
                task_event(800, job, 0, end_type, 1),
            ]
        capacity_events = [
            machine_event(0, 1, ADD, 0.5),
            machine_event(700, 1, ADD, future_cpus),
        ]
        trace = write_trace(
            tmp_path / name, task_events=events, machine_events=capacity_events
        )
        return sorted(learn_eviction_risk(spark, trace).collect())

    before = predict_risks("before", FAIL, 0.25)
    after = predict_risks("after", EVICT, 1.0)
    assert [row.evicted for row in before] != [row.evicted for row in after]
    assert [row.risk for row in before] == pytest.approx(
        [row.risk for row in after], rel=1e-9
    )
    assert len({row.risk for row in before}) > 1


@pytest.mark.parametrize(
    "model", [learn_usage_from_request, learn_job_failure, learn_task_profiles]
)
def test_fit_warns_when_max_iterations_is_reached(spark, small_trace, model):
    with pytest.warns(ConvergenceWarning):
        model(spark, small_trace, max_iterations=2)


def test_injected_anomalies_are_flagged_with_main_signal_and_do_not_mask_each_other(
    spark, tmp_path
):
    rng = random.Random(0)

    def make_hourly_usage(machine, hour_no, slowdown=1):
        return {
            **usage(
                hour_no * 3600,
                (hour_no + 1) * 3600,
                1,
                0,
                machine,
                rng.uniform(0.2, 0.4),
            ),
            "canonical_memory_usage": rng.uniform(0.2, 0.4),
            "cycles_per_instruction": slowdown * rng.uniform(1.8, 2.2),
        }

    normal_rows = [
        make_hourly_usage(machine, hour_no)
        for machine in range(50)
        for hour_no in range(1, 9)
    ]
    trace = write_trace(
        tmp_path,
        machine_events=[
            machine_event(0, machine, ADD, memory=1.0) for machine in range(50)
        ],
        task_usage=[
            *normal_rows,
            make_hourly_usage(7, 9, slowdown=2),
            make_hourly_usage(8, 9, slowdown=1e6),
        ],
        task_events=[task_event(7200 + task, 1, task, FAIL, 11) for task in range(20)],
    )
    anomalies_df = (
        learn_machine_anomalies(spark, trace)
        .where("is_anomaly")
        .select("machine_id", "hour_no", "main_signal")
    )
    expected_slowdowns = [(machine, 9, "cycles_per_instruction") for machine in (7, 8)]
    assert sorted(anomalies_df.collect()) == [*expected_slowdowns, (11, 2, "failures")]


@pytest.mark.parametrize(
    "trace", ["small_trace", "odd_trace", "held_out_trace", "empty_trace"]
)
def test_anomalies_are_rare_and_every_machine_hour_has_a_score(spark, request, trace):
    machine_hours = learn_machine_anomalies(
        spark, request.getfixturevalue(trace)
    ).collect()
    assert all(np.isfinite(row.score) for row in machine_hours)
    assert sum(row.is_anomaly for row in machine_hours) <= 0.1 * len(machine_hours)
    assert len({(row.machine_id, row.hour_no) for row in machine_hours}) == len(
        machine_hours
    )
