"""Storage for named results in JSON Lines format."""

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracemill.scratch import new_scratch_path
from tracemill.sources.files import Location
from tracemill.sources.tables import VersionedTable

_RESULT_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class ResultStore:
    """Stores named results under ``root``, or in a scratch directory for this run if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "results"))

    def save(self, name: str, df: DataFrame) -> None:
        """Overwrite the result ``name``, leaving other results unchanged."""
        self._table(name).replace(df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a result. A schema mismatch raises ``ValueError`` and leaves the result unchanged."""
        self._table(name).append(df)

    def publish(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute a result, save it with its elapsed time, and return the stored rows."""
        table = self._table(name)
        start_time = time.perf_counter()
        staged = table.stage(compute())
        table.commit(staged, elapsed_seconds=time.perf_counter() - start_time)
        return table.read()

    def load(self, name: str) -> DataFrame:
        return self._table(name).read()

    def elapsed_seconds(self, name: str) -> float | None:
        """Return how long a published result took to compute and store."""
        manifest = self._table(name).manifest()
        return manifest.notes.get("elapsed_seconds") if manifest else None

    def names(self) -> list[str]:
        return [
            name
            for name in self.root.names()
            if _RESULT_NAME_PATTERN.fullmatch(name) and self._table(name).exists()
        ]

    def _table(self, name: str) -> VersionedTable:
        if not _RESULT_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid result name")
        return VersionedTable(self.spark, (self.root / name).path, "json")
