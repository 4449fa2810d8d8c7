"""Tests for live tables under restarts, batch retries and late-arriving data."""

import re
from collections import Counter
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.traces import task_event, usage, write_table, write_trace
from tracemill.jobs import discover_live_tables, load_reference_sql
from tracemill.schema import EVICT, FAIL, SCHEDULE, SECOND, SUBMIT
from tracemill.sources.keyed import MAX_INCREMENTS
from tracemill.sources.logs import read_log
from tracemill.sources.tables import VersionedTable, partition_of
from tracemill.streaming import aggregates, appends, histories, upserts

BACKFILLS = {
    aggregates.EventCounts: aggregates.stream_event_counts,
    aggregates.MachineLoad: aggregates.stream_machine_load,
    aggregates.UsagePerRequest: aggregates.stream_usage_per_request,
    aggregates.EvictionProbability: aggregates.stream_eviction_probability,
    appends.DistinctTaskEvents: appends.stream_dedup_task_events,
    appends.UsageBeforeEviction: appends.stream_usage_before_eviction,
    histories.FailureRecovery: histories.stream_failure_recovery,
    histories.MachineState: histories.stream_machine_state,
    histories.EvictionBursts: histories.stream_eviction_bursts,
    upserts.TaskStates: upserts.upsert_task_state,
    upserts.MachineAttributes: upserts.upsert_machine_attributes,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the inbox, restarts the table and reads it once it has caught up."""

    def run(table_class, **logs):
        for log, rows in logs.items():
            write_table(tmp_path / "inbox" / log / f"{uuid4().hex}.parquet", log, rows)
        table = table_class(spark, str(tmp_path / "table"), str(tmp_path / "inbox"))
        table.start(state_partitions=2).awaitTermination()
        return table.read()

    return run


def simulate_uncommitted_batch(table_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash between writing its output and committing the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (table_dir / "checkpoint" / "commits" / name).unlink()


def test_every_live_table_is_covered():
    assert set(discover_live_tables().values()) == set(BACKFILLS)


def test_interrupted_backfill_resumes_with_remaining_batches(
    spark, odd_trace, tmp_path, monkeypatch
):
    batch_sizes = []
    attempts = count(1)
    original_apply = upserts.TaskStates.apply

    def fail_on_second_call(table, batch_df):
        if next(attempts) == 2:
            raise InterruptedError
        original_apply(table, batch_df)
        batch_sizes.append(batch_df.count())

    monkeypatch.setattr(upserts.TaskStates, "apply", fail_on_second_call)
    with pytest.raises(StreamingQueryException):
        upserts.upsert_task_state(spark, odd_trace, str(tmp_path))
    result_df = upserts.upsert_task_state(spark, odd_trace, str(tmp_path))

    assert (
        len(batch_sizes) >= 3
        and sum(batch_sizes) == read_log(spark, odd_trace, "task_events").count()
    )
    assert_matches_sql(
        result_df, load_reference_sql(upserts.upsert_task_state), odd_trace
    )


def test_running_table_processes_files_as_they_arrive(spark, tmp_path):
    table = upserts.TaskStates(spark, str(tmp_path))
    query = table.start(interval="50 milliseconds")
    try:
        for event_type in (SUBMIT, SCHEDULE):
            staged_file = tmp_path / f"{event_type}.parquet"
            write_table(
                staged_file,
                "task_events",
                [task_event(600 + event_type, 1, 0, event_type)],
            )
            staged_file.rename(tmp_path / "inbox" / "task_events" / staged_file.name)
            query.processAllAvailable()
            assert_rows_equal(
                table.read().select("first_us", "event_type"),
                [(600 * SECOND, event_type)],
            )
    finally:
        query.stop()


def test_backfill_rejects_shared_inbox(spark, odd_trace, tmp_path):
    with pytest.raises(ValueError, match="own inbox"):
        aggregates.EventCounts(spark, inbox=str(tmp_path)).backfill(odd_trace)


def test_history_compaction_preserves_results(spark, odd_trace):
    table = histories.EvictionBursts(spark)
    result_df = table.backfill(odd_trace, batches=MAX_INCREMENTS + 2)
    manifest = table.history.stored.manifest()
    assert manifest.version > MAX_INCREMENTS + 2
    assert max(Counter(map(partition_of, manifest.folders)).values()) <= MAX_INCREMENTS
    assert_matches_sql(
        result_df, load_reference_sql(histories.stream_eviction_bursts), odd_trace
    )


@pytest.mark.parametrize("asked, expected", [(None, 8), (3, 3)])
def test_small_backfill_creates_expected_number_of_state_partitions(
    spark, tmp_path, asked, expected
):
    trace = write_trace(tmp_path, task_events=[task_event(600, 1, 0, SUBMIT)])
    appends.stream_dedup_task_events(spark, trace, str(tmp_path / "table"), asked)
    assert len(list(tmp_path.glob("table/checkpoint/state/0/[0-9]"))) == expected


@pytest.mark.parametrize(
    "table_class",
    [upserts.TaskStates, histories.FailureRecovery, aggregates.EvictionProbability],
)
def test_single_key_batch_scans_only_its_bucket(
    deliver, tmp_path, spark, monkeypatch, table_class
):
    events = [task_event(700, job, 0, FAIL, 5, scheduling_class=0) for job in range(40)]
    deliver(table_class, task_events=events)
    write_table(tmp_path / "inbox/task_events/one.parquet", "task_events", events[:1])

    scanned_dirs = set()
    original_scan = VersionedTable.scan
    monkeypatch.setattr(
        VersionedTable,
        "scan",
        lambda table, manifest: scanned_dirs.update(manifest.folders)
        or original_scan(table, manifest),
    )
    table_class(
        spark, str(tmp_path / "table"), str(tmp_path / "inbox")
    ).start().awaitTermination()
    assert (
        len(set(map(partition_of, scanned_dirs)))
        == 1
        < len({path.name for path in tmp_path.glob("table/*/*/bucket=*")})
    )


@pytest.mark.parametrize(
    "table_class", [appends.DistinctTaskEvents, aggregates.EvictionProbability]
)
def test_duplicates_are_combined_map_side_before_state_shuffle(
    spark, tmp_path, table_class
):
    events = [
        task_event(700, max(job, 0), 0, EVICT, 5, scheduling_class=0)
        for job in range(-1000, 2000)
    ]
    write_table(tmp_path / "inbox/task_events/all.parquet", "task_events", events)
    query = table_class(spark, str(tmp_path)).start(state_partitions=2)
    query.awaitTermination()

    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert not re.search("Python|Arrow|Pandas", node.toString())
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 2000


def test_join_output_of_duplicate_evictions_and_usage_is_spread_across_tasks(deliver):
    evictions = [task_event(700, 1, 0, EVICT, 5)] * 300
    usage_rows = [usage(600, 900, 1, 0, 5)] * 400
    joined_df = deliver(
        appends.UsageBeforeEviction, task_events=evictions, task_usage=usage_rows
    )
    rows_per_file = [
        size
        for _, size in joined_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 120_000 and max(rows_per_file) < 30_000


def test_late_failure_splits_recovery_interval(deliver):
    deliver(
        histories.FailureRecovery,
        task_events=[
            task_event(700, 1, 0, FAIL, 5),
            task_event(900, 1, 0, SCHEDULE, 6),
        ],
    )
    result_df = deliver(
        histories.FailureRecovery, task_events=[task_event(800, 1, 0, FAIL, 6)]
    )
    assert_rows_equal(result_df, [(1, 0, 800 * SECOND, 100 * SECOND, 6, 6, False)])


def test_late_eviction_merges_two_bursts(deliver):
    def make_evictions(*timestamps):
        return [
            task_event(seconds, seconds // 1000, 0, EVICT, 5) for seconds in timestamps
        ]

    assert (
        deliver(
            histories.EvictionBursts,
            task_events=make_evictions(700, 710, 720, 1320, 1330, 1340),
        ).count()
        == 2
    )
    result_df = deliver(histories.EvictionBursts, task_events=make_evictions(1020))
    assert_rows_equal(result_df, [(5, 700 * SECOND, 1340 * SECOND, 7, 2)])


def test_request_bucket_is_removed_when_its_only_task_changes_request(deliver):
    assert_rows_equal(
        deliver(
            aggregates.UsagePerRequest, task_usage=[usage(600, 900, 1, 0, 5, 0.125)]
        ),
        [],
    )
    for cpu_request, bucket in ((0.25, 0.25), (0.75, 0.5)):
        result_df = deliver(
            aggregates.UsagePerRequest,
            task_events=[task_event(600, 1, 0, SUBMIT, cpu_request=cpu_request)],
        )
        assert_rows_equal(result_df, [("cpu", bucket, 0.125, 0.0)])


def test_out_of_order_update_does_not_restore_deleted_attribute(spark, tmp_path):
    table = upserts.MachineAttributes(spark, str(tmp_path / "table"))

    def apply_change(time_us, deleted):
        change = {
            "time_us": time_us,
            "machine_id": 1,
            "attribute_name": "disks",
            "attribute_deleted": deleted,
        }
        trace = write_trace(
            tmp_path / uuid4().hex,
            machine_attributes=[{**change, "attribute_value": "4"}],
        )
        table.apply(read_log(spark, trace, "machine_attributes"))
        return table.read()

    apply_change(20, deleted=True)
    assert_rows_equal(apply_change(10, deleted=False), [])
    for _ in range(2):
        assert_rows_equal(apply_change(30, deleted=False), [(1, "disks", "4", 30)])


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    deliver(aggregates.EventCounts, task_events=[task_event(600, 1, 0, SUBMIT)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "table/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf
