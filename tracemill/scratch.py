"""Scratch files, stored in the cluster's shared checkpoint directory so they survive executor loss.

Each process creates its own subdirectory there and deletes only that subdirectory on exit.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tracemill.sources.files import Location

_scratch_dirs: dict[str, Location] = {}
_scratch_dirs_lock = Lock()
_scoped_dirs: ContextVar[list[Location]] = ContextVar("short_lived")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    root = get_scratch_root(spark)
    with _scratch_dirs_lock:
        if root not in _scratch_dirs:
            scratch_dir = Location(spark, root) / f"tracemill-{uuid4().hex}"
            scratch_dir.make_folder()
            _scratch_dirs[root] = scratch_dir
        return f"{_scratch_dirs[root].path}/{prefix}-{uuid4().hex}"


def materialise(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back to truncate its lineage.

    Unlike an RDD checkpoint, this supports column pruning and gives Spark accurate size statistics, so it
    can choose a broadcast join before it starts shuffling the other side.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    _scoped_dirs.get([]).append(Location(spark, path))
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so streaming jobs do not accumulate them."""
    table_dirs: list[Location] = []
    token = _scoped_dirs.set(table_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for table_dir in table_dirs:
            table_dir.remove()


def cleanup_scratch_dirs() -> None:
    """Delete the scratch directories created by this process. DataFrames that read from them become invalid."""
    with _scratch_dirs_lock:
        while _scratch_dirs:
            _, scratch_dir = _scratch_dirs.popitem()
            scratch_dir.remove()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory. Raises on a cluster with none configured, so jobs call it to fail fast."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@atexit.register
def _cleanup_at_exit() -> None:
    # The directories cannot be deleted if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        cleanup_scratch_dirs()
