"""Deterministic sampling of a trace by job."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.scratch import new_scratch_path
from tracemill.session import run_concurrently
from tracemill.sources.logs import DataRoot, read_log
from tracemill.sources.tables import VersionedTable

# Maps each log with a job_id to the output column for its sampled row count.
_ROW_COUNT_COLUMN_BY_LOG = {
    "job_events": "job_event_rows",
    "task_events": "task_event_rows",
    "task_constraints": "constraint_rows",
    "task_usage": "usage_rows",
}
_NUM_HASH_BUCKETS = 2**32


def is_sampled(fraction: float, seed: int) -> Column:
    """Return whether the row's job is sampled. Hashing only ``job_id`` and ``seed`` keeps logs consistent without a join."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    return F.pmod(F.xxhash64(F.lit(seed), "job_id"), F.lit(_NUM_HASH_BUCKETS)) < int(
        fraction * _NUM_HASH_BUCKETS
    )


def sample_trace_by_job(
    spark: SparkSession,
    data_root: DataRoot,
    sample_root: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible sample of complete jobs across the logs and return row counts per job.

    ``sample_root`` can then be used as a data root for workloads that need only the four logs with a ``job_id``.
    """
    root = sample_root or new_scratch_path(spark, "sample")
    sample_filter = is_sampled(fraction, seed)

    def sample_log(log: str) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{log}")
        table.replace(read_log(spark, data_root, log).filter(sample_filter))
        return table.read().select("job_id", F.lit(log).alias("log"))

    sampled = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, sample_log, _ROW_COUNT_COLUMN_BY_LOG),
    )
    return sampled.groupBy("job_id").agg(
        *(
            F.count_if(F.col("log") == log).alias(name)
            for log, name in _ROW_COUNT_COLUMN_BY_LOG.items()
        )
    )
