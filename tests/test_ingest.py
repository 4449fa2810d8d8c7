"""Tests for landing, loading, merging, compaction and sampling. The malformed lines are synthetic."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal, connect
from tests.traces import delivered, shard_path, task_event, usage, write_trace
from tracemill.ingest.bulk import ingest_gzip_shards, load_warehouse
from tracemill.ingest.compaction import compact_usage_by_hour
from tracemill.ingest.incremental import ingest_incremental
from tracemill.ingest.merge import TaskEventStore, merge_delivered_task_events
from tracemill.ingest.sampling import sample_trace_by_job
from tracemill.ingest.scans import scan_catalog_table
from tracemill.ingest.validation import validate_shard_lines
from tracemill.ingest.warehouse import Warehouse
from tracemill.jobs import load_reference_sql
from tracemill.plans.capacity import run_cpu_distribution
from tracemill.schema import LOG_SCHEMAS, SCHEDULE
from tracemill.sources import landing
from tracemill.sources.catalog import STANDARD_CATALOG, Catalog
from tracemill.sources.csv_shards import read_csv_shards, write_csv_shards
from tracemill.sources.logs import read_log
from tracemill.sources.shards import ShardSet
from tracemill.sources.tables import VersionedTable

LOG = "machine_events"


def land(root: Path, file_path: str, *lines: str) -> Path:
    file = root / file_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return file


def event(machine: int) -> str:
    return f"600,{machine},0,,0.5,"


def machines(spark, root: Path) -> list[int]:
    return sorted(row.machine_id for row in read_log(spark, str(root), LOG).collect())


def test_standard_catalog_matches_trace_catalog(spark, small_trace):
    assert Catalog.read(spark, small_trace).layouts == STANDARD_CATALOG.layouts


@pytest.mark.parametrize("log", LOG_SCHEMAS)
def test_catalog_scan_supports_every_log(spark, odd_trace, log):
    df = scan_catalog_table(spark, odd_trace, log)
    assert df.dtypes == [
        ("file_path", "string"),
        ("line_no", "bigint"),
        *LOG_SCHEMAS[log].items(),
    ]
    assert df.dropna(subset=df.columns[2]).count() > 50


@pytest.mark.parametrize(
    "options",
    [{"log": "task"}, {"log": ""}, {"fields": ["CPU_request"]}, {"fields": ["cpu"]}],
)
def test_catalog_names_must_match_exactly(spark, odd_trace, options):
    with pytest.raises(ValueError):
        scan_catalog_table(spark, odd_trace, **options)


def test_csv_shards_round_trip_edge_cases_and_reject_embedded_commas(spark, tmp_path):
    schema = {"text": "string", "flag": "boolean", "number": "double"}
    rows = [(' "padded" ', True, 5e-324), ("#é\\", False, 0.1 + 0.2), ("x", None, None)]
    write_csv_shards(
        spark.createDataFrame(rows, list(schema)).coalesce(1),
        str(tmp_path),
        schema,
        gzipped=True,
    )
    for path in (tmp_path, tmp_path / "part-*.csv.gz", next(tmp_path.glob("*.csv.gz"))):
        assert_rows_equal(read_csv_shards(spark, str(path), schema), rows)

    with pytest.raises(Exception, match="comma"):
        write_csv_shards(
            spark.createDataFrame([("a,b", True, 1.0)], list(schema)),
            str(tmp_path),
            schema,
            False,
        )


def test_landing_preserves_line_order_keeps_first_delivery_and_blocks_path_traversal(
    spark, tmp_path
):
    lines = [event(machine) for machine in range(300)]
    rows = delivered(shard_path(LOG, 0), 1, lines)[::-1] + delivered(
        shard_path(LOG, 0), 2, ["second copy"]
    )
    trace = write_trace(
        tmp_path, shard_lines=rows + delivered(f"../{shard_path(LOG, 1)}", 1, lines)
    )

    landing_dir = tmp_path / "landing"
    landing.StagedDeliveries(
        read_log(spark, trace, "shard_lines"), STANDARD_CATALOG, str(landing_dir)
    ).land_all()
    (part_file,) = (landing_dir / shard_path(LOG, 0)).glob("part-*")
    assert gzip.decompress(part_file.read_bytes()).decode().splitlines() == lines
    assert not (landing_dir.parent / LOG).exists()


def test_large_shard_is_split_into_part_files_and_loaded_as_one_shard(spark, tmp_path):
    trace = write_trace(
        tmp_path, shard_lines=delivered(shard_path(LOG, 3), 1, map(event, range(100)))
    )
    root = str(tmp_path / "landing")
    landing.StagedDeliveries(
        read_log(spark, trace, "shard_lines"),
        STANDARD_CATALOG,
        root,
        lines_per_piece=10,
    ).land_all()

    assert len(list(Path(root, shard_path(LOG, 3)).glob("part-*"))) > 1
    assert_rows_equal(
        ingest_gzip_shards(spark, root, logs=[LOG]),
        [(shard_path(LOG, 3), LOG, 3, 100, 0, 200, 600, 600)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), STANDARD_CATALOG)
    warehouse.load_new(LOG, root, delivery=1)
    assert_rows_equal(
        warehouse.table(LOG).read().groupBy("file_path").count(),
        [(shard_path(LOG, 3), 100)],
    )

    land(Path(root), shard_path(LOG, 4), event(100))
    assert_rows_equal(run_cpu_distribution(spark, root), [(0.5, 101)])
    assert read_csv_shards(spark, f"{root}/{LOG}", LOG_SCHEMAS[LOG]).count() == 101


def test_line_with_byte_order_mark_is_rejected_even_at_start_of_file(spark, tmp_path):
    lines = delivered(
        shard_path(LOG, 0), 1, ["\ufeff" + event(machine) for machine in range(4)]
    )
    report_df = ingest_gzip_shards(
        spark, write_trace(tmp_path, shard_lines=lines[2:]), logs=[LOG]
    )
    assert_rows_equal(report_df.select("rows_loaded", "rows_rejected"), [(0, 2)])


def test_oversized_file_is_split_across_partitions(spark, tmp_path):
    land(tmp_path, shard_path(LOG, 0), *map(event, range(160)))
    shards = ShardSet(spark, str(tmp_path), STANDARD_CATALOG.layout(LOG))
    lines_df = shards.lines(shards.paths, max_gzip_bytes=100)
    assert_rows_equal(
        lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        [(n, 20) for n in range(8)],
    )


def test_load_reads_each_line_once(spark, tmp_path, monkeypatch):
    land(tmp_path, shard_path(LOG, 0), event(1), "bad", event(2))
    read_count = spark.sparkContext.accumulator(0)
    original_lines = ShardSet.lines
    counting_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    monkeypatch.setattr(
        ShardSet,
        "lines",
        lambda *args: original_lines(*args).withColumn(
            "line_text", counting_udf("line_text")
        ),
    )

    report_df = ingest_gzip_shards(spark, str(tmp_path))
    assert_rows_equal(report_df.select("rows_loaded", "rows_rejected"), [(2, 1)])
    assert read_count.value == 3


@pytest.mark.parametrize("order", [("bulk", "new"), ("new", "bulk")])
def test_bulk_and_incremental_loads_append_to_same_table(spark, tmp_path, order):
    land(tmp_path / "bulk", shard_path(LOG, 0), *map(event, range(100)))
    land(tmp_path / "new", shard_path(LOG, 0, count=10), *map(event, range(100, 103)))
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Catalog([STANDARD_CATALOG.layout(LOG)])
    )
    loaders = {
        "bulk": warehouse.load,
        "new": lambda source_dir: warehouse.load_new(LOG, source_dir),
    }
    for mode, source_dir in (*zip(order, order), *zip(order, reversed(order))):
        loaders[mode](str(tmp_path / source_dir))
    assert machines(spark, tmp_path / "warehouse") == list(range(103))


def test_read_log_rejects_log_stored_in_multiple_formats(spark, tmp_path):
    write_trace(tmp_path)
    land(tmp_path, shard_path(LOG, 0), event(1))
    with pytest.raises(ValueError, match="more than one form"):
        read_log(spark, str(tmp_path), LOG)


def test_read_log_accepts_exported_shards_with_any_file_name(
    spark, small_trace, tmp_path
):
    source_df = read_log(spark, small_trace, LOG)
    write_csv_shards(source_df, str(tmp_path / LOG), LOG_SCHEMAS[LOG], gzipped=True)
    assert_rows_equal(
        read_log(spark, str(tmp_path), LOG), [tuple(row) for row in source_df.collect()]
    )


def test_catalog_layouts_round_trip_through_csv(spark, small_trace, tmp_path):
    read_log(spark, small_trace, "field_catalog").write.csv(
        str(tmp_path / "fields"), header=True
    )
    assert (
        Catalog.read(spark, str(tmp_path), str(tmp_path / "fields")).layouts
        == STANDARD_CATALOG.layouts
    )


def test_catalog_file_next_to_shards_determines_field_order(spark, tmp_path):
    fields = [
        "machine ID,INTEGER,YES",
        "time,INTEGER,YES",
        "event type,INTEGER,YES",
        "CPUs,FLOAT,NO",
    ]
    fields += ["Memory,FLOAT,NO", "platform ID,STRING_HASH_OR_INTEGER,NO"]
    rows = (
        f"{LOG}/part-?????-of-?????.csv.gz,{position},{field}\n"
        for position, field in enumerate(fields, start=1)
    )
    (tmp_path / "another.csv").write_text("not,a,catalog\n")
    (tmp_path / "layout.csv").write_text(
        "file pattern,field number,content,format,mandatory\n" + "".join(rows)
    )
    land(tmp_path, shard_path(LOG, 0), "5000000000,600,0,0.5,,p", ",600,0,0.5,,p")

    warehouse = load_warehouse(spark, str(tmp_path))
    for root in (str(tmp_path), warehouse.root):
        assert_rows_equal(
            read_log(spark, root, LOG), [(600, 5_000_000_000, 0, "p", 0.5, None)]
        )


def test_load_filters_shards_is_idempotent_and_quarantines_invalid_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    land(landing_dir, shard_path(LOG, 0), event(1), "600,,0,,,", "", event(1))
    land(landing_dir, shard_path(LOG, 1), event(2), "600,3,0,,half,")
    land(landing_dir, f"{shard_path(LOG, 2)}.tmp", event(9))

    load_warehouse(spark, str(landing_dir), str(warehouse_dir), logs=[LOG], shards=[0])
    assert machines(spark, warehouse_dir) == [1, 1]
    assert sorted(path.name for path in warehouse_dir.iterdir()) == [LOG, "quarantine"]

    for shards in ([1], None):
        warehouse = load_warehouse(
            spark, str(landing_dir), str(warehouse_dir), logs=[LOG], shards=shards
        )
        assert machines(spark, warehouse_dir) == [1, 1, 2]
    assert_rows_equal(
        warehouse.quarantine(LOG).read(),
        [
            (shard_path(LOG, 0), 0, "600,,0,,,", "missing_mandatory", "machine_id"),
            (shard_path(LOG, 0), 0, "", "field_count", None),
            (shard_path(LOG, 1), 1, "600,3,0,,half,", "bad_format", "cpus"),
        ],
    )


def test_load_accepts_uncompressed_shards(spark, tmp_path):
    (tmp_path / LOG).mkdir()
    (tmp_path / shard_path(LOG, 0).removesuffix(".gz")).write_text(
        f"{event(1)}\n{event(2)}"
    )
    load_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"), logs=[LOG])
    assert machines(spark, tmp_path / "warehouse") == [1, 2]


def test_load_raises_when_directory_has_no_shards(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="matches the catalog"):
        load_warehouse(spark, str(tmp_path))


def test_validation_quarantines_raw_text_of_invalid_lines(spark, tmp_path):
    trace = write_trace(
        tmp_path, shard_lines=delivered(shard_path(LOG, 0), 1, [event(1), "soon,1,,,,"])
    )
    validate_shard_lines(spark, trace, str(tmp_path / "quarantine"))
    quarantine_df = VersionedTable(spark, str(tmp_path / "quarantine")).read()
    assert_rows_equal(
        quarantine_df,
        [(shard_path(LOG, 0), 1, 2, "soon,1,,,,", "missing_mandatory", "event_type")],
    )


def test_incremental_load_ingests_late_and_backdated_shards_and_skips_redeliveries(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"

    def load_delivery(delivery):
        warehouse = Warehouse(spark, str(warehouse_dir), STANDARD_CATALOG)
        warehouse.load_new(LOG, str(landing_dir), delivery)
        return warehouse.table(LOG).read().select("machine_id", "shard_no", "delivery")

    land(landing_dir, shard_path(LOG, 5), event(5), "bad")
    load_delivery(1)
    os.utime(land(landing_dir, shard_path(LOG, 0), event(0)), (1, 1))
    land(landing_dir, shard_path(LOG, 5), event(55))
    load_delivery(2)
    assert_rows_equal(load_delivery(3), [(5, 5, 1), (0, 0, 2)])
    assert machines(spark, warehouse_dir) == [0, 5]


@pytest.mark.parametrize("rows_were_committed", [False, True])
def test_interrupted_incremental_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, rows_were_committed
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir), STANDARD_CATALOG)
    original_commit = VersionedTable.commit

    def interrupt_data_commit(table, *args, **kwargs):
        if rows_were_committed or "quarantine" in table.root.path:
            original_commit(table, *args, **kwargs)
        if "quarantine" not in table.root.path:
            raise InterruptedError

    land(landing_dir, shard_path(LOG, 0), event(0))
    warehouse.load_new(LOG, str(landing_dir))
    land(landing_dir, shard_path(LOG, 1), event(1), "bad")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", interrupt_data_commit)
        warehouse.load_new(LOG, str(landing_dir))
    warehouse.load_new(LOG, str(landing_dir))
    assert (
        machines(spark, warehouse_dir) == [0, 1]
        and warehouse.quarantine(LOG).read().count() == 1
    )


@pytest.mark.parametrize("log", ["", "usage"])
def test_incremental_load_rejects_unknown_log(spark, odd_trace, log):
    with pytest.raises(ValueError, match="unknown log"):
        ingest_incremental(spark, odd_trace, log=log)


@pytest.mark.parametrize(
    "job", [merge_delivered_task_events, compact_usage_by_hour, ingest_incremental]
)
def test_rerun_with_same_output_path_is_idempotent(spark, odd_trace, tmp_path, job):
    job(spark, odd_trace, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_trace, str(tmp_path)), load_reference_sql(job), odd_trace
    )


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def create_events_df(name, *rows):
        return read_log(
            spark, write_trace(tmp_path / name, task_events=rows), "task_events"
        )

    def interrupt_commit(*_):
        raise InterruptedError

    store = TaskEventStore(spark, str(tmp_path / "table"))
    store.create(
        create_events_df(
            "known",
            task_event(700, 1, 0, SCHEDULE, 5),
            task_event(4000, 2, 0, SCHEDULE, 6),
        )
    )
    correction_df = create_events_df("delivered", task_event(4000, 2, 0, SCHEDULE, 7))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", interrupt_commit)
        store.merge(correction_df)
    assert_rows_equal(
        store.read().select("machine_id", "delivered"), [(5, False), (6, False)]
    )

    store.merge(correction_df)
    assert_rows_equal(
        store.read().select("machine_id", "delivered"), [(5, False), (7, True)]
    )
    assert store.table.manifest().folders == [
        "version=1/hour_slot=0",
        "version=3/hour_slot=1",
    ]


def test_reloading_one_hour_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    for name, cpu, hours in (("old", 0.25, None), ("new", 0.5, [1])):
        rows = [usage(start, start + 300, 1, 0, 1, cpu) for start in (600, 3600, 3600)]
        report_df = compact_usage_by_hour(
            spark, write_trace(tmp_path / name, task_usage=rows), path, hours
        )

    assert_rows_equal(report_df, [(1, 1, 1, 1, 0.5)])
    assert_rows_equal(
        VersionedTable(spark, path).read().select("hour_no", "cpu_rate"),
        [(0, 0.25), (1, 0.5)],
    )


@pytest.mark.parametrize("trace", ["large_trace", "odd_trace", "empty_trace"])
def test_sample_contains_all_rows_for_about_ten_percent_of_jobs(
    spark, request, trace, tmp_path
):
    root = request.getfixturevalue(trace)
    logs = ("job_events", "task_events", "task_constraints", "task_usage")
    report_df = sample_trace_by_job(spark, root, str(tmp_path))
    sampled_ids = [row.job_id for row in report_df.collect()]

    with connect(root) as conn:
        log_counts = [
            dict(conn.sql(f"SELECT job_id, count(*) FROM {log} GROUP BY 1").fetchall())
            for log in logs
        ]
    total_jobs = len(set().union(*log_counts))
    assert abs(len(sampled_ids) - total_jobs / 10) <= 1.5 * total_jobs**0.5 + 1
    assert_rows_equal(
        report_df,
        [
            (job_id, *(counts.get(job_id, 0) for counts in log_counts))
            for job_id in sampled_ids
        ],
    )
    for log in logs:
        sql = (
            f"SELECT * FROM {log} WHERE list_contains({sampled_ids}::BIGINT[], job_id)"
        )
        assert_matches_sql(read_log(spark, str(tmp_path), log), sql, root)


def test_sample_is_determined_by_seed(spark, odd_trace):
    def sample_job_ids(seed):
        return {
            row.job_id
            for row in sample_trace_by_job(
                spark, odd_trace, fraction=0.5, seed=seed
            ).collect()
        }

    assert sample_job_ids(1) == sample_job_ids(1) != sample_job_ids(2)
