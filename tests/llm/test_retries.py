"""Tests that job results are unchanged when tasks fail after producing their output and are retried."""

from collections.abc import Iterator

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tracemill.llm import batches, queries
from tracemill.scratch import materialise
from tracemill.session import run_concurrently

JOBS = [
    corpus_pipeline.run,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.identified_languages,
    queries.document_scores,
    queries.exact_duplicate_groups,
    queries.stored_token_index,
    queries.nearest_vectors,
    queries.sampled_segmentations,
    queries.document_token_counts,
]


def inject_first_attempt_failures(monkeypatch: pytest.MonkeyPatch, marker_dir) -> None:
    """Make every task that reads Parquet or runs Python fail at the end of its first attempt.

    Each failure writes a marker file to ``marker_dir``.
    """

    def run_and_fail_once(func, input_batches: Iterator) -> Iterator:
        yield from func(input_batches)
        if (task_context := TaskContext.get()).attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("a loss made up for the test")

    def read_parquet_with_failures(reader, path):
        df = original_read_parquet(reader, path)
        return batches.map_batches(df, iter, df.schema)

    original_read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(batches, "_run_and_release", run_and_fail_once)
    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_with_failures)


def test_task_retries_do_not_change_results(spark, data_dir, tmp_path):
    data_root = str(data_dir / "sf0.001")
    baseline_dfs = run_concurrently(
        spark, lambda job: materialise(job(spark, data_root)), JOBS
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_first_attempt_failures(monkeypatch, tmp_path)
        retried_results = run_concurrently(
            spark, lambda job: job(spark, data_root).collect(), JOBS
        )

    assert len(list(tmp_path.iterdir())) > 10 * len(JOBS)
    for baseline_df, rows in zip(baseline_dfs, retried_results):
        assert rows
        assert_rows_equal(baseline_df, list(map(tuple, rows)))
