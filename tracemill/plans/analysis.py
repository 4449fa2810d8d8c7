"""Common workflow for the standard analyses: read the logs, compute the result and store it by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tracemill.sources.logs import DataRoot, read_log
from tracemill.sources.results import ResultStore


class Analysis(NamedTuple):
    """An analysis definition: its result name, its transformation and its input logs in argument order."""

    name: str
    compute: Callable[..., DataFrame]
    logs: tuple[str, ...]

    def over(self, spark: SparkSession, data_root: DataRoot) -> DataFrame:
        """Compute the result from the logs under ``data_root`` without storing it."""
        return self.compute(
            *(read_log(spark, data_root, log_name) for log_name in self.logs)
        )

    def run(
        self, spark: SparkSession, data_root: DataRoot, result_root: str | None = None
    ) -> DataFrame:
        """Store the result as JSON under its name, overwriting only that result, and return the stored rows."""
        return ResultStore(spark, result_root).publish(
            self.name, lambda: self.over(spark, data_root)
        )
