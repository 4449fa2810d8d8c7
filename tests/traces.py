"""Builders for small test traces. All rows, names and malformed lines are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tracemill.schema import (
    AFTER_TRACE,
    FIVE_MINUTES,
    LOG_SCHEMAS,
    SECOND,
    TABLE_SCHEMAS,
    TRACE_START,
)
from tracemill.sources.catalog import STANDARD_CATALOG

LAST_WINDOW_US = 29 * FIVE_MINUTES

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "boolean": "bool",
    "string": "string",
}

CATALOG_ROWS = [
    {
        "file_pattern": layout.file_pattern,
        "field_number": field_number,
        "field_name": field.name,
        "field_format": field.format,
        "mandatory": field.mandatory,
    }
    for layout in STANDARD_CATALOG.layouts.values()
    for field_number, field in enumerate(layout.fields, start=1)
]


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_trace(data_root: Path, **tables: Iterable[dict]) -> str:
    """Write all tables as Parquet under ``data_root`` and return that path.

    Omitted columns are null. Omitted tables are empty, except ``field_catalog``, which gets the standard catalog.
    """
    tables.setdefault("field_catalog", CATALOG_ROWS)
    for name in TABLE_SCHEMAS:
        write_table(data_root / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_root)


def machine_event(
    seconds: float, machine: int, event_type: int, cpus: float | None = 1.0, **fields
) -> dict:
    return {
        "time_us": int(seconds * SECOND),
        "machine_id": machine,
        "event_type": event_type,
        "cpus": cpus,
        **fields,
    }


def job_event(seconds: float, job: int, event_type: int, **fields) -> dict:
    return {
        "time_us": int(seconds * SECOND),
        "job_id": job,
        "event_type": event_type,
        **fields,
    }


def task_event(
    seconds: float,
    job: int,
    task: int,
    event_type: int,
    machine: int | None = None,
    **fields,
) -> dict:
    return {
        **job_event(seconds, job, event_type),
        "task_index": task,
        "machine_id": machine,
        "priority": 0,
        **fields,
    }


def usage(
    start: float,
    end: float,
    job: int,
    task: int,
    machine: int,
    cpu: float | None = 0.25,
    **fields,
) -> dict:
    interval = {"start_us": int(start * SECOND), "end_us": int(end * SECOND)}
    return {
        **interval,
        "job_id": job,
        "task_index": task,
        "machine_id": machine,
        "cpu_rate": cpu,
        **fields,
    }


def csv_line(log: str, row: dict) -> str:
    values = (row.get(column) for column in LOG_SCHEMAS[log])
    return ",".join(
        "" if value is None else str(int(value) if isinstance(value, bool) else value)
        for value in values
    )


def shard_path(log: str, shard_index: int, count: int = 9) -> str:
    return f"{log}/part-{shard_index:05}-of-{count:05}.csv.gz"


def delivered(file_path: str, delivery: int, lines: Iterable[str]) -> list[dict]:
    return [
        {
            "file_path": file_path,
            "delivery": delivery,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


class OddTrace:
    """Generate random logs with frequent ties, duplicates, nulls and boundary timestamps.

    Keys and timestamps have low cardinality. Keys are also skewed: one machine and one task each account for
    about half of the rows.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        row_counts = {
            "machine_events": 90,
            "machine_attributes": 160,
            "job_events": 70,
            "task_constraints": 90,
        }
        tables = {log: self._rows(log, row_counts.get(log, 900)) for log in LOG_SCHEMAS}
        return {**tables, "shard_lines": self._shard_lines(tables["task_events"])}

    def _rows(self, log: str, count: int) -> list[dict]:
        rows = [getattr(self, f"_{log}")() for _ in range(count)]
        rows += self.random.choices(rows, k=count // 10) + rows[:1] * (count // 5)
        self.random.shuffle(rows)
        return rows

    def _pick(self, *choices):
        return self.random.choice(choices)

    def _instant(self) -> int:
        if self.random.random() < 0.06:
            return self._pick(0, 0, TRACE_START - 1, TRACE_START)
        window_start = self.random.randrange(
            TRACE_START, LAST_WINDOW_US + 1, FIVE_MINUTES
        )
        return window_start + self._pick(
            0, 0, 0, -1, 2 * SECOND, 5 * SECOND, 5 * SECOND + 1
        )

    def _time(self) -> int:
        return AFTER_TRACE if self.random.random() < 0.03 else self._instant()

    def _machine(self) -> int:
        if self.random.random() < 0.5:
            return 10
        return self._pick(
            1, 2, 9, 11, 100, 5_000_000_000, self.random.randrange(20, 30)
        )

    def _task(self) -> dict:
        if self.random.random() < 0.45:
            return {"job_id": 10, "task_index": 1}
        job_id = self._pick(1, 2, 10, 7_000_000_000, self.random.randrange(20, 40))
        return {"job_id": job_id, "task_index": self.random.randrange(9)}

    def _amount(self) -> float | None:
        return self._pick(
            None,
            0.0,
            0.125,
            self.random.randrange(64) / 256,
            self.random.randrange(16) / 1024,
        )

    def _attribute(self) -> dict:
        value = self._pick(
            None,
            "",
            "0",
            "7",
            "007",
            "12",
            "a",
            "A",
            "é",
            "～",
            "\U0001f600",
            "9" * 19,
            "7 ",
        )
        return {
            "attribute_name": self._pick("k", "k", "K", "m"),
            "attribute_value": value,
        }

    def _owner(self) -> dict:
        return {
            "user_hash": self._pick(None, "u", "U", "v", " w "),
            "scheduling_class": self._pick(None, 0, 0, 1, 3),
        }

    def _machine_events(self) -> dict:
        return {
            "time_us": self._time(),
            "machine_id": self._machine(),
            "event_type": self._pick(0, 0, 1, 1, 2, 2, 3),
            "platform_id": self._pick(None, "p", "P"),
            "cpus": self._pick(None, 0.0, 0.25, 0.5, 1.0),
            "memory": self._pick(None, 0.0, 0.25, 0.5),
        }

    def _machine_attributes(self) -> dict:
        machine_id = self._pick(
            self._machine(), self._machine(), self.random.randrange(1000)
        )
        is_deleted = self.random.random() < 0.25
        return {
            "time_us": self._time(),
            "machine_id": machine_id,
            **self._attribute(),
            "attribute_deleted": is_deleted,
        }

    def _job_events(self) -> dict:
        event = {
            "time_us": self._time(),
            "job_id": self._task()["job_id"],
            "event_type": self._pick(0, 0, *range(9)),
        }
        return {
            **event,
            **self._owner(),
            "logical_job_name": self._pick(None, "x", "y"),
        }

    def _task_events(self) -> dict:
        return {
            "time_us": self._time(),
            **self._task(),
            **self._owner(),
            "machine_id": self._machine() if self.random.random() < 0.9 else None,
            "event_type": self._pick(0, 1, 1, 1, 1, 2, 2, 3, 3, 3, 4, *range(9)),
            "priority": self._pick(0, 0, 1, 2, 9, 11),
            **{
                column: self._amount()
                for column in ("cpu_request", "memory_request", "disk_space_request")
            },
            "different_machines_restriction": (
                True if self.random.random() < 0.04 else self._pick(None, False)
            ),
        }

    def _task_constraints(self) -> dict:
        time_us = self._pick(
            0, 0, 9 * FIVE_MINUTES, 9 * FIVE_MINUTES, 9 * FIVE_MINUTES, self._time()
        )
        task_key = self._task()
        operator = self._pick(0, 1, 1, 2, 3, 4)
        return {
            "time_us": time_us,
            **task_key,
            "comparison_operator": operator,
            **self._attribute(),
        }

    def _task_usage(self) -> dict:
        start = self._instant()
        end = max(
            0,
            start
            + self._pick(
                -FIVE_MINUTES, 0, 1, SECOND, *[FIVE_MINUTES] * 6, 14 * FIVE_MINUTES
            ),
        )
        metrics = {
            name: self._amount()
            for name, dtype in LOG_SCHEMAS["task_usage"].items()
            if dtype == "double"
        }
        return {
            "start_us": start,
            "end_us": AFTER_TRACE if self.random.random() < 0.01 else end,
            **self._task(),
            "machine_id": self._machine(),
            **metrics,
            "cycles_per_instruction": self._pick(None, 0.0, 0.1, 1e-9, 1e22, 2 / 3),
            "aggregation_type": self._pick(None, False, True),
        }

    def _shard_lines(self, existing_events: list[dict]) -> list[dict]:
        rows = []
        for log in LOG_SCHEMAS:
            for shard_index, delivery in ((0, 2), (1, 1), (4, 1)):
                lines = [
                    self._maybe_damaged(csv_line(log, row))
                    for row in self._rows(log, 30)
                ]
                rows += delivered(shard_path(log, shard_index), delivery, lines)
                rows += delivered(
                    shard_path(log, shard_index),
                    3,
                    self._pick([], lines, lines[:5], lines[::-1]),
                )
        corrections = [
            {**event, "priority": self._pick(event["priority"], 5)}
            for event in existing_events[:1000]
        ]
        rows += delivered(
            shard_path("task_events", 2),
            2,
            (csv_line("task_events", event) for event in corrections),
        )
        rows += delivered(
            shard_path("task_usage", 1, count=10),
            2,
            [csv_line("task_usage", self._task_usage())],
        )
        rows += delivered(shard_path("task_usage", 6), 3, [""])
        for invalid_path in (
            "notes.txt",
            f"{shard_path('task_usage', 3)}.tmp",
            f"../{shard_path('task_usage', 3)}",
        ):
            rows += delivered(
                invalid_path, 1, [csv_line("task_usage", self._task_usage())]
            )
        return rows

    def _maybe_damaged(self, line: str) -> str:
        if self.random.random() < 0.7:
            return line
        fields = line.split(",")
        edge_values = (
            "",
            " 1",
            "+1",
            "-1",
            "1.",
            ".5",
            "NaN",
            "1e999",
            "1d",
            "true",
            '"1"',
            "１２",
            "1\u0085",
            str(2**63),
        )
        fields[self.random.randrange(len(fields))] = self._pick(
            *edge_values, "0" * 30 + "1", "1E0", "2"
        )
        return self._pick(
            "",
            line[: len(line) // 2],
            line + ",",
            "\ufeff" + line,
            *[",".join(fields)] * 8,
        )


class InexactFloatTrace(OddTrace):
    """An ``OddTrace`` with amounts that doubles cannot represent exactly, so sums accumulate rounding error."""

    def _amount(self) -> float | None:
        return self._pick(None, 0.0, 0.1, 0.3, 0.6, 0.0007)
