"""Test versioned tables, keyed tables, the result store and scratch directories."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tracemill import scratch
from tracemill.jobs import load_reference_sql
from tracemill.operators.groups import KeyGroups
from tracemill.reports.tasks import task_attempts
from tracemill.sources.files import Location
from tracemill.sources.keyed import KeyedTable
from tracemill.sources.logs import read_log
from tracemill.sources.results import ResultStore
from tracemill.sources.tables import Manifest, VersionedTable


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "part int, value string")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_failed_write_preserves_table_and_does_not_block_next_write(table, frame):
    table.replace(frame((1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            frame((1, "new")).withColumn(
                "value", F.raise_error("stopped").cast("string")
            )
        )
    assert_rows_equal(table.read(), [(1, "old")])

    table.append(frame((2, "later")))
    assert_rows_equal(table.read(), [(1, "old"), (2, "later")])


def test_uncommitted_rows_are_not_visible(table, frame):
    table.stage(frame((1, "lost")))
    assert not table.exists()
    table.append(frame((2, "kept")))
    assert_rows_equal(table.read(), [(2, "kept")])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, frame):
    table.replace(frame((1, "a"), (2, "b"), (3, "c")), "part")
    table.replace_partitions(frame((2, "B"), (4, "D")), "part", [2, 3, 4])
    assert_rows_equal(table.read(), [(1, "a"), (2, "B"), (4, "D")])


def test_writes_delete_no_files_and_superseded_versions_are_listed(
    table, frame, tmp_path
):
    table.replace(frame((1, "a")), "part")
    files_before = set(tmp_path.rglob("*"))
    table.replace(frame((1, "b"), (2, "b")), "part")
    table.replace_partitions(frame((1, "c")), "part", [1])
    table.stage(frame((1, "being written")), "part")

    assert files_before <= set(tmp_path.rglob("*"))
    assert table.superseded() == [f"{tmp_path}/version=1"]


def test_keyed_table_upserts_and_deletes_by_key_across_compaction(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["part"], buckets=1, max_increments=2)
    table.upsert(frame((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    expected = [(1, "f"), (3, "d"), (None, "g")]
    for _ in range(3):
        table.upsert(frame((1, "f"), (None, "g")), cleared=frame((1, ""), (2, "")))
        assert_rows_equal(table.read(), expected)
    assert len(VersionedTable(spark, str(tmp_path)).superseded()) == 3


def test_compaction_merges_small_updates_without_rewriting_large_folders_or_other_buckets(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["part"], buckets=4, max_increments=2)
    table.upsert(
        spark.range(8000).selectExpr(
            "int(id) AS part", "sha2(string(id), 256) AS value"
        )
    )
    base_folders = table.stored.manifest().folders
    (bucket,) = table.upsert(frame((1, "a")))
    table.upsert(frame(), cleared=frame((1, "")))

    *unchanged_folders, compacted_folder = table.stored.manifest().folders
    assert (
        unchanged_folders == base_folders
        and compacted_folder == f"version=4/bucket={bucket}"
    )
    assert all(
        f"/bucket={bucket}/" in file for file in table.read([bucket]).inputFiles()
    )
    assert table.read().count() == 7999


def test_latest_manifest_lookup_needs_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_manifests").mkdir()
    for version in range(1, 10_001):
        (tmp_path / f"_manifests/{version}.json").write_text(
            json.dumps(Manifest(version, {}, [], {})._asdict())
        )
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "_matches")

    table = VersionedTable(spark, str(tmp_path))
    assert table.manifest().version == 10_000 and len(exists_calls) < 30
    exists_calls.clear()
    assert table.manifest().version == 10_000 and len(exists_calls) == 1


def test_keyed_table_preserves_null_keys_when_another_key_is_skewed(
    splitting_spark, tmp_path
):
    rows = [(1, str(i)) for i in range(50)] + [(None, "kept")]
    table = KeyedTable(splitting_spark, str(tmp_path), ["part"])
    table.upsert(splitting_spark.createDataFrame(rows, "part int, value string"))
    assert_rows_equal(table.read(), rows)


def test_save_overwrites_only_named_result_and_append_adds_rows(spark, frame, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.save("first", frame((1, "a")))
    store.save("second", frame((None, "b")))
    store.save("first", frame())
    store.append("second", frame((2, None)))

    reopened_store = ResultStore(spark, str(tmp_path))
    assert reopened_store.names() == ["first", "second"]
    assert_rows_equal(reopened_store.load("first"), [])
    assert_rows_equal(reopened_store.load("second"), [(None, "b"), (2, None)])


def test_append_with_schema_mismatch_raises_and_writes_nothing(spark, frame, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.save("result", frame((1, "a")))
    files_before = set(tmp_path.rglob("*"))
    for mismatched_df in (
        frame((2, "b")).drop("value"),
        frame((2, "b")).withColumn("part", F.lit(2.0)),
    ):
        with pytest.raises(ValueError, match="does not match"):
            store.append("result", mismatched_df)
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "*"])
def test_result_store_rejects_unsafe_names(spark, frame, tmp_path, name):
    with pytest.raises(ValueError, match="result name"):
        ResultStore(spark, str(tmp_path)).save(name, frame())


def test_job_accepts_dataframes_instead_of_path(spark, odd_trace):
    events_df = read_log(spark, odd_trace, "task_events").filter("priority > 1")
    loosely_typed_df = events_df.withColumns(
        {"task_index": F.col("task_index").cast("long"), "extra": F.lit(1)}
    )
    sql = f"WITH task_events AS (SELECT * FROM main.task_events WHERE priority > 1) {load_reference_sql(task_attempts)}"
    assert_matches_sql(
        task_attempts(spark, {"task_events": loosely_typed_df}), sql, odd_trace
    )


def test_read_log_raises_on_missing_or_unknown_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log(spark, str(tmp_path), "task_events")
    with pytest.raises(ValueError, match="unknown table"):
        read_log(spark, str(tmp_path), "task")


def test_read_log_raises_on_missing_column_instead_of_filling_nulls(
    spark, odd_trace, tmp_path
):
    renamed_df = read_log(spark, odd_trace, "task_events").withColumnRenamed(
        "scheduling_class", "class"
    )
    renamed_df.write.parquet(str(tmp_path / "task_events.parquet"))
    for root in (str(tmp_path), {"task_events": renamed_df}):
        with pytest.raises(ValueError, match="lacks the columns scheduling_class"):
            read_log(spark, root, "task_events")


def test_read_log_discovers_partition_columns(spark, odd_trace, tmp_path):
    events_df = read_log(spark, odd_trace, "machine_events")
    root = tmp_path / "a root, 100%"
    events_df.write.parquet(
        str(root / "machine_events.parquet"), partitionBy="event_type"
    )
    assert_rows_equal(
        read_log(spark, str(root), "machine_events"),
        [tuple(row) for row in events_df.collect()],
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "another-job").mkdir()

    materialised_df = scratch.materialise(session.range(3))
    assert all(
        tmp_path in Path(file.removeprefix("file://")).parents
        for file in materialised_df.inputFiles()
    )
    scratch.cleanup_scratch_dirs()
    assert [path.name for path in tmp_path.iterdir()] == ["another-job"]


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = scratch.materialise(spark.range(3))
    with scratch.short_lived_tables():
        files = [
            Path(file.removeprefix("file://"))
            for file in scratch.materialise(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and outer_df.count() == 3


def test_local_session_does_not_require_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert scratch.materialise(spark.range(3)).count() == 3
    assert list(tmp_path.glob("tracemill-*/table-*"))


def test_cluster_session_requires_checkpoint_dir_before_skew_detection():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(session, "table")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        KeyGroups.measure(["part"], SimpleNamespace(sparkSession=session))
