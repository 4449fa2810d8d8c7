"""Test physical plan properties that query results on small tables cannot reveal."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from tracemill.drilldowns.pressure import eviction_log
from tracemill.jobs import discover_jobs
from tracemill.plans.recovery import FAILURE_RECOVERY
from tracemill.plans.suite import ANALYSES
from tracemill.reports.evictions import top_evicting_machines
from tracemill.reports.tasks import crash_loops, task_attempts

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if ".reports." in inspect.getmodule(job).__name__
}
REPORT_JOBS |= {name: analysis.over for name, analysis in ANALYSES.items()}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, odd_trace, plan, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Python|Pandas|CartesianProduct|Broadcast",
        plan(REPORT_JOBS[name](session, odd_trace)),
    )


@pytest.mark.parametrize(
    "name", ["q6_usage_per_request", "q7_evictions_by_utilisation"]
)
def test_all_resources_share_one_column_pruned_scan_per_log(
    spark, small_trace, plan, name
):
    analysis = ANALYSES[name]
    plan_text = plan(analysis.over(spark, small_trace))
    assert count_nodes(plan_text, "Scan") == len(analysis.logs)
    assert "user_hash" not in plan_text and "page_cache" not in plan_text


def test_event_filters_are_pushed_down_to_scan(spark, small_trace, plan):
    assert re.search(
        r"PushedFilters: .*In\(event_type, \[1,3\]\)",
        plan(FAILURE_RECOVERY.over(spark, small_trace)),
    )


@pytest.mark.parametrize("job", [task_attempts, crash_loops])
def test_deduplication_sorting_and_grouping_share_one_shuffle(
    spark, small_trace, plan, job
):
    assert count_nodes(plan(job(spark, small_trace)), "Exchange") == 1


def test_top_evicting_machines_applies_partial_window_limit_before_shuffle(
    spark, small_trace, plan
):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(top_evicting_machines(spark, small_trace))
    )


def test_eviction_log_is_sorted_by_time(splitting_spark, small_trace):
    times = [
        row.time_us for row in eviction_log(splitting_spark, small_trace).collect()
    ]
    assert len(times) > 100 and times == sorted(times)
