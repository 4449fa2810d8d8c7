"""Tests for the contents, file layout and shuffle counts of hour-partitioned tables. All rows are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.traces import task_event, usage, write_trace
from tracemill.ingest.compaction import compact_usage_by_hour
from tracemill.ingest.merge import EVENT_KEY_COLUMNS, TaskEventStore
from tracemill.operators.layout import FilePlan
from tracemill.schema import SCHEDULE
from tracemill.sources.logs import read_log
from tracemill.sources.tables import VersionedTable


@pytest.fixture(scope="module")
def small_files(spark: SparkSession) -> SparkSession:
    """Return a session with a target file size of about 100 rows and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each DataFrame written to a versioned table."""
    plans, original_stage = [], VersionedTable.stage

    def explain_and_stage(table, df, *partition_by):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_stage(table, df, *partition_by)

    monkeypatch.setattr(VersionedTable, "stage", explain_and_stage)
    return plans


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def rows_to_strings(df: DataFrame) -> list[str]:
    """Return the rows as sorted strings, so that NaN equals itself and -0.0 differs from 0.0."""
    return sorted(map(str, df.collect()))


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]


def create_task_events_df(
    spark: SparkSession, trace_dir: Path, rows: list[dict]
) -> DataFrame:
    return read_log(spark, write_trace(trace_dir, task_events=rows), "task_events")


def test_compaction_shuffles_once_and_scales_file_count_with_partition_size(
    small_files, tmp_path, written_plans
):
    rows = [usage(600, 900, 1, task, 1) for task in range(400)] + [
        usage(3600, 3900, 1, 0, 1)
    ] * 2
    path = str(tmp_path / "table")
    report_df = compact_usage_by_hour(
        small_files, write_trace(tmp_path, task_usage=rows), path
    )

    assert_rows_equal(report_df, [(0, 400, 0, 400, 100.0), (1, 1, 1, 1, 0.25)])
    assert list(map(shuffles, written_plans)) == [1]
    stored_df = VersionedTable(small_files, path).read()
    assert [
        len(count_rows_per_file(stored_df.filter(F.col("hour_no") == hour)))
        for hour in (0, 1)
    ] == [4, 1]


@pytest.mark.parametrize("copies", [2, 200])
def test_compaction_deduplicates_rows_with_nulls_and_special_floats(
    small_files, tmp_path, copies
):
    base_row = usage(600, 900, 1, 0, 1)
    rows = [
        base_row | {"disk_io_time": value}
        for value in (-0.0, 0.0, float("nan"), float("inf"), 5e-324, None)
    ]
    rows += [base_row | {column: None} for column in base_row] + [
        {},
        base_row | {"sample_portion": -0.0},
    ]
    rows += [usage(-4000, 0, 1, 0, 1, None)]
    trace = write_trace(tmp_path, task_usage=rows * copies)
    path = str(tmp_path / "table")
    report_df = compact_usage_by_hour(small_files, trace, path)

    assert_rows_equal(
        report_df, [(-1, 1, copies - 1, 1, 0.0), (0, 11, 12 * copies - 11, 1, 2.5)]
    )
    stored_df = VersionedTable(small_files, path).read().drop("hour_no")
    assert rows_to_strings(stored_df) == rows_to_strings(
        read_log(small_files, trace, "task_usage").distinct()
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["differing rows", "copies"])
def test_hot_key_does_not_skew_partitions(small_files, value):
    uniform_df = small_files.range(1, 1001).selectExpr(
        "0 AS hour", "id AS key", "id AS value"
    )
    hot_key_df = small_files.range(1000).selectExpr(
        "0 AS hour", "0 AS key", f"{value} AS value"
    )
    file_plan = FilePlan.measure(uniform_df.union(hot_key_df), "hour", ["key"])

    partitioned_df = file_plan.lay_out(
        lambda df, _: df.withColumn("task", F.spark_partition_id()), DataFrame.distinct
    )
    assert partitioned_df.groupBy("task").count().agg(F.max("count")).first()[0] < 150
    assert rows_to_strings(file_plan.distinct()) == rows_to_strings(
        file_plan.rows.distinct()
    )


def test_event_store_create_and_merge_each_shuffle_once(
    small_files, tmp_path, written_plans
):
    store = TaskEventStore(small_files, str(tmp_path / "table"))
    store.create(
        create_task_events_df(
            small_files,
            tmp_path / "known",
            [task_event(700, 1, n, SCHEDULE, 5) for n in range(250)],
        )
    )
    store.merge(
        create_task_events_df(
            small_files,
            tmp_path / "new",
            [task_event(700, 1, n, SCHEDULE, 6) for n in range(240, 260)],
        )
    )

    assert_rows_equal(
        store.read().groupBy("machine_id", "delivered").count(),
        [(5, False, 240), (6, True, 20)],
    )
    assert list(map(shuffles, written_plans)) == [1, 1]
    assert len(count_rows_per_file(store.read())) == 3


@pytest.mark.parametrize("variants", [2, 300], ids=["ordinary events", "hot events"])
def test_merge_replaces_all_rows_with_matching_key_and_keeps_null_key_rows(
    small_files, tmp_path, variants
):
    corrected_event = task_event(700, 1, 0, SCHEDULE)
    unchanged_event = task_event(700, 1, 1, SCHEDULE)
    null_key_events = [corrected_event | {column: None} for column in EVENT_KEY_COLUMNS]

    def replicate_across_machines(name, rows, machine_ids):
        machine_rows = [
            row | {"machine_id": machine_id}
            for row in rows
            for machine_id in machine_ids
        ]
        return create_task_events_df(small_files, tmp_path / name, machine_rows * 2)

    retained_df = replicate_across_machines(
        "kept", [unchanged_event, *null_key_events], range(variants)
    )
    latest_df = replicate_across_machines(
        "latest", [corrected_event, *null_key_events], [None, 0]
    )
    store = TaskEventStore(small_files, str(tmp_path / "table"))
    store.create(
        retained_df.union(
            replicate_across_machines("replaced", [corrected_event], range(variants))
        )
    )
    store.merge(
        replicate_across_machines("earlier", [corrected_event], range(1, variants + 1))
    )
    store.merge(latest_df)

    expected_df = retained_df.withColumn("delivered", F.lit(False)).union(
        latest_df.withColumn("delivered", F.lit(True))
    )
    assert rows_to_strings(store.read()) == rows_to_strings(expected_df.distinct())
