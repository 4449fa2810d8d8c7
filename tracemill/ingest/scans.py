"""Scans that read CSV data in place, without loading it into a table."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from statistics import median_low

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.schema import TASK_KEY
from tracemill.scratch import new_scratch_path
from tracemill.session import run_concurrently
from tracemill.sources.catalog import Catalog
from tracemill.sources.csv_shards import read_csv_shards, write_csv_shards
from tracemill.sources.landing import deduplicate_shard_deliveries
from tracemill.sources.lines import parse_lines_permissive
from tracemill.sources.logs import DataRoot, read_log


def scan_catalog_table(
    spark: SparkSession,
    data_root: DataRoot,
    log: str = "task_events",
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse a log's delivered lines permissively using the catalog schema; malformed values become null.

    ``fields`` selects a subset of the fields. An unknown log or field raises ``ValueError``.
    """
    layout = Catalog.read(spark, data_root).layout(log)
    lines = deduplicate_shard_deliveries(
        read_log(spark, data_root, "shard_lines"), layout
    )
    return parse_lines_permissive(
        lines.select("file_path", "line_no", "line_text"), layout, fields
    )


def scan_csv_shards(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Write the usage log as CSV shards, half uncompressed and half gzipped, and read it back.

    The result equals the original log, demonstrating that a trace can be exported to CSV losslessly.
    """
    columns = Catalog.read(spark, data_root).layout("task_usage").columns
    usage = read_log(spark, data_root, "task_usage")
    output_dirs = {
        True: new_scratch_path(spark, "gzipped-shards"),
        False: new_scratch_path(spark, "plain-shards"),
    }
    should_gzip = _is_in_first_half(usage, data_root)

    def write_shards(gzipped: bool) -> None:
        write_csv_shards(
            usage.filter(should_gzip == gzipped), output_dirs[gzipped], columns, gzipped
        )

    run_concurrently(spark, write_shards, output_dirs)
    # Scan separately to avoid skew: Spark sizes tasks by bytes on disk, so tasks with gzipped files would get far more rows.
    gzipped_df, plain_df = (
        read_csv_shards(spark, output_dir, columns)
        for output_dir in output_dirs.values()
    )
    return gzipped_df.unionByName(plain_df)


def _is_in_first_half(usage: DataFrame, data_root: DataRoot) -> Column:
    """Return a predicate that splits a stored log in half by file name, so file pruning reads each file only once.

    A single file, a log parsed from shards or a caller-supplied DataFrame is split by row hash and scanned once per half.
    """
    input_files = [] if isinstance(data_root, Mapping) else usage.inputFiles()
    file_names = {path.rpartition("/")[2] for path in input_files}
    if len(file_names) > 1:
        # Rows parsed from shards have no file metadata.
        with suppress(AnalysisException):
            return usage.metadataColumn("_metadata")["file_name"] <= median_low(
                file_names
            )
    return F.hash(*TASK_KEY, "start_us") < 0
