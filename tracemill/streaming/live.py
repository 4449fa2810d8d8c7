"""Shared support for streaming tables: input directories, checkpointing, state store settings and backfill."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracemill.schema import LOG_SCHEMAS, to_ddl
from tracemill.scratch import new_scratch_path, get_scratch_root, short_lived_tables
from tracemill.session import run_concurrently
from tracemill.sources.files import Location
from tracemill.sources.logs import DataRoot, read_log

BACKFILL_BATCHES = 3
_MIN_FILES_PER_BATCH = 2

# By default, the file source stops tracking and ignores files more than a week older than the newest file.
FILE_RETENTION_OPTIONS = {"maxFileAge": "36500d"}

# State is never evicted, so store it on disk rather than on the executor heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class LiveTable(ABC):
    """Table stored under ``path`` and updated incrementally from Parquet files arriving in ``<inbox>/<log>``.

    The checkpoint is stored alongside the output, so a restart neither loses nor duplicates input.
    ``inputs`` maps each source log to the columns the table reads from it.
    """

    inputs: ClassVar[dict[str, Sequence[str]]]

    def __init__(
        self, spark: SparkSession, path: str | None = None, inbox: str | None = None
    ):
        """``path`` defaults to a scratch directory for this run, and ``inbox`` defaults to ``<path>/inbox``."""
        self.spark = spark
        self.path = path or new_scratch_path(spark, "live-table")
        self.inbox = Location(spark, inbox or f"{self.path}/inbox")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink, given one stream per entry in ``inputs``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's contents as of the last completed micro-batch."""

    def start(
        self,
        interval: str | None = None,
        files_per_batch: Mapping[str, int] | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is omitted, process all available files and stop.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        get_scratch_root(self.spark)
        streams = [
            self._stream(log, (files_per_batch or {}).get(log)) for log in self.inputs
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _override_state_settings(self.spark, state_partitions):
            return writer.start()

    def backfill(
        self,
        data_root: DataRoot,
        state_partitions: int | None = None,
        batches: int = BACKFILL_BATCHES,
    ) -> DataFrame:
        """Replay the stored logs in ``batches`` micro-batches, or slightly more, and return the table's contents.

        The logs are copied to the inbox only once, so an interrupted backfill resumes where it stopped. The first
        start fixes ``state_partitions``, so choose a value that suits the table's entire lifetime.
        """
        if not self.inbox.path.startswith(f"{self.path}/"):
            raise ValueError(
                "a backfill needs the table's own inbox; other tables would read its copies too"
            )
        file_counts = run_concurrently(
            self.spark,
            lambda log: self._copy_to_inbox(data_root, log, batches),
            self.inputs,
        )
        files_per_batch = {
            log: _compute_files_per_batch(count, batches)
            for log, count in zip(self.inputs, file_counts)
        }
        self.start(
            files_per_batch=files_per_batch, state_partitions=state_partitions
        ).awaitTermination()
        return self.read()

    def _copy_to_inbox(self, data_root: DataRoot, log: str, batches: int) -> int:
        """Copy a log in its stored order, split into enough files for every batch, and return the file count."""
        target = self.inbox / log / "backfill"
        if not target.exists():
            log_df = read_log(self.spark, data_root, log).select(*self.inputs[log])
            staging_dir = Location(self.spark, self.path) / f"draft-{uuid4().hex}"
            rows_per_file = ceil(log_df.count() / (batches * _MIN_FILES_PER_BATCH))
            log_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir.path
            )
            staging_dir.move_to(target)
        return target.count("part-*")

    def _stream(self, log: str, files_per_batch: int | None) -> DataFrame:
        input_dir = self.inbox / log
        input_dir.make_folder()
        reader = self.spark.readStream.schema(
            to_ddl({column: LOG_SCHEMAS[log][column] for column in self.inputs[log]})
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.options(
            recursiveFileLookup=True, **FILE_RETENTION_OPTIONS
        ).parquet(input_dir.path)


def for_each_batch(
    writer: DataStreamWriter, batch_fn: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            batch_fn(batch, batch_id)

    return writer.foreachBatch(process_batch)


def _compute_files_per_batch(file_count: int, batches: int) -> int:
    """Split the files evenly across batches, using a smaller batch size if the last batch would be empty."""
    max_per_batch = (file_count - 1) // max(batches - 1, 1)
    return max(min(ceil(file_count / batches), max_per_batch), 1)


@contextmanager
def _override_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override the session config while a query starts and copies it. User state store settings take precedence."""
    with _SETTINGS_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
