"""Test round-tripping the usage log through CSV shards. All rows are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_rows_equal
from tests.traces import csv_line, shard_path, usage, write_table
from tracemill.ingest import scans
from tracemill.schema import LOG_SCHEMAS
from tracemill.sources.logs import read_log
from tracemill.sources.tables import VersionedTable

LOG = "task_usage"
ROWS = [
    usage(600, 900, 2**40, task, 1, None if task % 3 else 0.1 + 0.2)
    for task in range(20)
] * 2


def as_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(map(row.get, LOG_SCHEMAS[LOG])) for row in rows]


def write_part_files(root: Path, rows: list[dict], num_parts: int) -> str:
    for part in range(num_parts):
        write_table(
            root / f"{LOG}.parquet" / f"part {part}.parquet", LOG, rows[part::num_parts]
        )
    return str(root)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows its scan outputs, before any filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_multi_file_log_is_scanned_once_across_plain_and_gzipped_shards(
    spark, tmp_path, monkeypatch
):
    scanned_counts = {}
    original_write = scans.write_csv_shards

    def count_and_write(df, folder, columns, gzipped):
        scanned_counts[gzipped] = count_scanned_rows(df)
        original_write(df, folder, columns, gzipped)

    monkeypatch.setattr(scans, "write_csv_shards", count_and_write)
    result = scans.scan_csv_shards(spark, write_part_files(tmp_path, ROWS, 4))

    assert scanned_counts == {True: 20, False: 20}
    extensions_df = result.selectExpr(
        "substring_index(input_file_name(), '.', -1) AS kind"
    )
    assert_rows_equal(extensions_df.groupBy("kind").count(), [("csv", 20), ("gz", 20)])


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize(
    "rows",
    [[], ROWS[:1], [*ROWS, ROWS[0] | {"job_id": None}, {}]],
    ids=["none", "one", "odd"],
)
def test_round_trip_handles_nulls_duplicates_and_empty_files(
    spark, tmp_path, rows, parts
):
    assert_rows_equal(
        scans.scan_csv_shards(spark, write_part_files(tmp_path, rows, parts)),
        as_tuples(rows),
    )


def test_round_trip_supports_versioned_table_csv_and_dataframe_sources(spark, tmp_path):
    source_df = read_log(spark, write_part_files(tmp_path / "parquet", ROWS, 3), LOG)
    VersionedTable(spark, str(tmp_path / "loaded" / LOG)).replace(
        source_df.repartition(3)
    )
    (tmp_path / "shards" / LOG).mkdir(parents=True)
    for part in range(2):
        shard = tmp_path / "shards" / shard_path(LOG, part).removesuffix(".gz")
        shard.write_text("\n".join(csv_line(LOG, row) for row in ROWS[part::2]))

    for root in ("loaded", "shards"):
        assert_rows_equal(
            scans.scan_csv_shards(spark, str(tmp_path / root)), as_tuples(ROWS)
        )
    assert_rows_equal(
        scans.scan_csv_shards(spark, {LOG: source_df.distinct()}), as_tuples(ROWS[:20])
    )
