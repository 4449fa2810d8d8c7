"""Test the full analysis suite end to end, using lines parsed in plain Python as the reference input."""

import gzip
import math
import re

import pytest

from tests.comparison import assert_rows_equal, connect
from tests.traces import OddTrace, shard_path
from tracemill.plans.suite import ANALYSES, STANDARD_ANALYSES, run_all_analyses
from tracemill.sources.catalog import STANDARD_CATALOG
from tracemill.sources.logs import read_log
from tracemill.sources.results import ResultStore
from tracemill.sources.tables import VersionedTable

FLOAT = re.compile(r"[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")
KEYS = {
    "q1_cpu_distribution": (None, "cpus"),
    "q2_power_lost": (None, None),
    "q3_class_distribution": ("entity", "scheduling_class"),
    "q4_eviction_probability": (None, "scheduling_class"),
    "q5_job_spread": (None, "machines"),
    "q6_usage_per_request": ("resource", "requested"),
    "q7_evictions_by_utilisation": ("resource", "utilisation"),
    "q8_failure_recovery": (None, None),
}


def parse_field(text, field):
    if not text and not field.mandatory:
        return None
    if field.format == "STRING" and text:
        return text
    if field.format == "BOOLEAN" and text in ("0", "1"):
        return text == "1"
    if field.format == "FLOAT" and FLOAT.fullmatch(text) and math.isfinite(float(text)):
        return float(text)
    if re.fullmatch("[0-9]+", text) and int(text) < {
        "LONG": 2**63,
        "INTEGER": 2**31,
    }.get(field.format, 0):
        return int(text)
    raise ValueError(text)


def parse_valid_rows(lines, layout):
    for path, line in lines:
        if re.fullmatch(layout.regex, path):
            try:
                cells = zip(line.split(","), layout.fields, strict=True)
                yield {field.name: parse_field(text, field) for text, field in cells}
            except ValueError:
                continue


@pytest.fixture
def mixed_folder(tmp_path):
    """Write synthetic shards with malformed lines (gzipped, plain and partially extracted) and a non-shard file. Omit job events."""
    rows = OddTrace(seed=1).tables()["shard_lines"]
    for log in ("machine_events", "task_events", "task_usage"):
        (tmp_path / log).mkdir()
        gzip_path, plain_path, partial_path = (
            shard_path(log, shard_index) for shard_index in (0, 1, 4)
        )
        for path in (gzip_path, plain_path, partial_path):
            lines = [
                f"{row['line_text']}\n".encode()
                for row in rows
                if row["file_path"] == path
            ]
            if path != plain_path:
                (tmp_path / path).write_bytes(gzip.compress(b"".join(lines)))
            if path != gzip_path:
                (tmp_path / path.removesuffix(".gz")).write_bytes(
                    b"".join(lines if path == plain_path else lines[:9])
                )
        (tmp_path / log / "stray.csv").write_bytes(b"".join(lines))
    return tmp_path


def test_individual_analyses_match_suite_run_on_mixed_and_malformed_shards(
    spark, mixed_folder
):
    analyses = [
        analysis for analysis in STANDARD_ANALYSES if "job_events" not in analysis.logs
    ]
    results_dir = str(mixed_folder / "results")
    run_all_analyses(
        spark, str(mixed_folder), results_dir, [analysis.name for analysis in analyses]
    )
    for analysis in analyses:
        stored_rows = ResultStore(spark, results_dir).load(analysis.name).collect()
        assert_rows_equal(
            analysis.over(spark, str(mixed_folder)), [tuple(row) for row in stored_rows]
        )

    lines = [
        (row["file_path"], row["line_text"])
        for row in OddTrace(seed=1).tables()["shard_lines"]
    ]
    expected_events = parse_valid_rows(lines, STANDARD_CATALOG.layout("machine_events"))
    assert_rows_equal(
        read_log(spark, str(mixed_folder), "machine_events"),
        [tuple(row.values()) for row in expected_events],
    )


def test_missing_log_raises_for_suite_and_individual_analysis(spark, mixed_folder):
    for run in (run_all_analyses, ANALYSES["q3_class_distribution"].run):
        with pytest.raises(FileNotFoundError, match="job_events"):
            run(spark, str(mixed_folder))


def test_rerun_after_interruption_stores_each_result_once_with_elapsed_time(
    spark, odd_trace, tmp_path, monkeypatch
):
    names = ["q1_cpu_distribution", "q2_power_lost"]
    original_commit = VersionedTable.commit

    def interrupt_power_lost_commit(table, *args, **kwargs):
        if table.root.path.endswith("q2_power_lost"):
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    store = ResultStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", interrupt_power_lost_commit)
        run_all_analyses(spark, odd_trace, str(tmp_path), names)
    assert store.names() == names[:1]

    rerun_df = run_all_analyses(spark, odd_trace, str(tmp_path), names)
    assert store.names() == names and all(
        store.elapsed_seconds(name) > 0 for name in names
    )
    assert rerun_df.count() == rerun_df.select("analysis", "x").distinct().count() > 2


@pytest.mark.parametrize("analyses", [[], ["q9"]])
def test_empty_or_unknown_analysis_selection_fails_fast(spark, tmp_path, analyses):
    with pytest.raises(ValueError, match="choose analyses"):
        run_all_analyses(spark, str(tmp_path), analyses=analyses)
