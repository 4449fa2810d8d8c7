"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import connect
from tests.traces import usage, write_trace
from tracemill.reports import sketches
from tracemill.schema import RESOURCES

HIGH_CARDINALITY_JOB_USAGE = [
    usage(600 + n % 3 * 3600, 20_000, 1, n, n // 2) for n in range(40_000)
]


@pytest.fixture(scope="module")
def wide_trace(tmp_path_factory):
    """Write a trace with one job that has more distinct tasks and machines than a sketch can count exactly."""
    return write_trace(
        tmp_path_factory.mktemp("wide"), task_usage=HIGH_CARDINALITY_JOB_USAGE
    )


@pytest.fixture(params=["large_trace", "wide_trace", "odd_trace", "empty_trace"])
def trace(request):
    return request.getfixturevalue(request.param)


def query_exact_counts(trace, sql):
    with connect(trace) as connection:
        return {key: metrics for key, *metrics in connection.sql(sql).fetchall()}


def assert_estimates_close(result, expected, slack):
    actual = {key: metrics for key, *metrics in result.collect()}
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key] == [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=slack) for count in distinct_counts),
        ]


def test_job_spread(spark, trace):
    sql = "SELECT job_id, count(*), count(DISTINCT machine_id), count(DISTINCT task_index) FROM task_usage GROUP BY 1"
    assert_estimates_close(
        sketches.approx_job_spread(spark, trace),
        query_exact_counts(trace, sql),
        slack=1,
    )


def test_job_spread_ignores_duplicates_and_row_order(spark, wide_trace, tmp_path):
    duplicated_trace = write_trace(
        tmp_path,
        task_usage=HIGH_CARDINALITY_JOB_USAGE[::-1] + HIGH_CARDINALITY_JOB_USAGE[::3],
    )
    original_df, duplicated_df = (
        sketches.approx_job_spread(spark, root).drop("usage_rows")
        for root in (wide_trace, duplicated_trace)
    )
    assert original_df.collect() == duplicated_df.collect()


def test_active_tasks(spark, trace):
    sql = """
        SELECT hour_no, count(*), count(DISTINCT (job_id, task_index)),
            (SELECT count(DISTINCT (job_id, task_index)) FROM task_usage WHERE start_us // 3600000000 <= hour_no)
        FROM (SELECT *, start_us // 3600000000 AS hour_no FROM task_usage) GROUP BY hour_no
    """
    assert_estimates_close(
        sketches.approx_active_tasks(spark, trace),
        query_exact_counts(trace, sql),
        slack=2,
    )


def test_hour_range_queries_use_compact_stored_sketches(spark, wide_trace, tmp_path):
    sketches.approx_active_tasks(spark, wide_trace, str(tmp_path))
    stored_sketches = sketches.ActiveTaskSketches(spark, str(tmp_path))

    assert stored_sketches.between(1, 2).first() == (
        26_666,
        pytest.approx(26_666, rel=0.05),
    )
    assert stored_sketches.between(7, 9).first() == (0, 0)
    assert all(
        len(row.sketch) < 17_000 for row in stored_sketches.table.read().collect()
    )


def test_usage_quantiles(spark, trace):
    actual = {
        row[:3]: row[3:]
        for row in sketches.approx_usage_quantiles(spark, trace).collect()
    }
    for resource in RESOURCES:
        sql = f"""
            SELECT start_us // 3600000000, list_sort(list({resource.usage}))
            FROM task_usage WHERE {resource.usage} IS NOT NULL GROUP BY 1
        """
        for hour, (values,) in query_exact_counts(trace, sql).items():
            for percent in sketches.QUANTILE_PERCENTS:
                sample_count, estimate = actual.pop((resource.name, hour, percent))
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                rank_tolerance = 0.001 * sample_count + 1
                assert sample_count == len(values) and min_rank <= max_rank
                assert (
                    min_rank - rank_tolerance
                    <= percent * sample_count / 100
                    <= max_rank + rank_tolerance
                )
    assert not actual
