import gzip
import json
import subprocess
import sys
from pathlib import Path

from tests.comparison import assert_rows_equal
from tests.traces import shard_path, task_event, write_table
from tracemill.cli import build_parser
from tracemill.jobs import discover_jobs
from tracemill.schema import SUBMIT, TRACE_START
from tracemill.sources.logs import read_log
from tracemill.sources.results import ResultStore
from tracemill.sources.tables import VersionedTable
from tracemill.streaming.aggregates import EventCounts


def run(spark, *argv):
    args = build_parser().parse_args([str(arg) for arg in argv])
    args.action(spark, args)


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(build_parser().format_help().split())


def test_module_entry_point_runs_analysis(odd_trace, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tracemill",
        "power_lost",
        odd_trace,
        "--result-root",
        str(tmp_path),
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )

    assert process.returncode == 0 and "power_lost_pct" in process.stdout
    (result_file,) = tmp_path.glob("q2_power_lost/version=1/part-*.json")
    assert 0 < json.loads(result_file.read_text())["power_lost_pct"] < 100


def test_report_reads_ingested_tables_and_stores_result(spark, odd_trace, tmp_path):
    warehouse_root = tmp_path / "warehouse"
    result_root = tmp_path / "results"
    filter_args = ["--logs", "machine_events", "--shards", 0, 4]
    run(
        spark,
        "ingest_gzip_shards",
        odd_trace,
        "--warehouse-root",
        warehouse_root,
        *filter_args
    )
    run(
        spark,
        "machine_state_durations",
        warehouse_root,
        "--result-root",
        result_root,
        "--show",
        0,
    )

    ingested_df = VersionedTable(spark, str(warehouse_root / "machine_events")).read()
    assert_rows_equal(ingested_df.select("shard_no").distinct(), [(0,), (4,)])
    assert (
        ResultStore(spark, str(result_root)).load("machine_state_durations").count() > 3
    )


def test_load_new_requires_only_landing_files(spark, tmp_path):
    shard_file = tmp_path / "landing" / shard_path("machine_events", 0)
    shard_file.parent.mkdir(parents=True)
    shard_file.write_bytes(gzip.compress(b"0,7,0,,0.5,0.25\n"))
    run(
        spark,
        "load_new",
        "machine_events",
        tmp_path / "landing",
        tmp_path / "warehouse",
    )
    assert_rows_equal(
        read_log(spark, str(tmp_path / "warehouse"), "machine_events"),
        [(0, 7, 0, None, 0.5, 0.25)],
    )


def test_follow_processes_pending_inbox_files(spark, tmp_path):
    write_table(
        tmp_path / "inbox/task_events/first.parquet",
        "task_events",
        [task_event(610, 1, 0, SUBMIT)],
    )
    run(
        spark,
        "follow",
        "EventCounts",
        tmp_path / "table",
        "--inbox",
        tmp_path / "inbox",
        "--state-partitions",
        3,
    )
    assert len(list(tmp_path.glob("table/checkpoint/state/0/[0-9]"))) == 3
    assert_rows_equal(
        EventCounts(spark, str(tmp_path / "table")).read(),
        [(TRACE_START, None, SUBMIT, 1)],
    )
