"""Test that every job with a reference SQL query matches that query's columns, types and rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_matches_sql
from tests.traces import InexactFloatTrace, write_trace
from tracemill.jobs import discover_jobs, load_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if load_reference_sql(job)}
SETUPS = {
    "typical": ("spark", "small_trace"),
    "odd": ("spark", "odd_trace"),
    "odd_with_hot_keys_split": ("splitting_spark", "odd_trace"),
    "empty": ("spark", "empty_trace"),
}


def clone_session(spark: SparkSession) -> SparkSession:
    """Return an isolated session with the same config, since starting a stream temporarily changes session settings."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module", params=SETUPS)
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on tables this small."""
    spark, trace = map(request.getfixturevalue, SETUPS[request.param])

    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(
            JOBS[name](clone_session(spark), trace),
            load_reference_sql(JOBS[name]),
            trace,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(assert_job_matches_sql, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons: dict[str, Future], name: str) -> None:
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "load_at_eviction",
        "machine_load_segments",
        "job_load_curve",
        "stranded_capacity",
    ],
)
def test_load_sums_match_reference_sql_with_inexact_floats(
    spark: SparkSession, tmp_path, name: str
) -> None:
    trace = write_trace(tmp_path, **InexactFloatTrace(seed=3).tables())
    assert_matches_sql(JOBS[name](spark, trace), load_reference_sql(JOBS[name]), trace)
