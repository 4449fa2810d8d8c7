"""Schemas, event codes, time constants and resource definitions for the six trace logs."""

from typing import NamedTuple

# Times are microsecond offsets. 0 and AFTER_TRACE are sentinels for events before and after the trace.
SECOND = 1_000_000
MINUTE = 60 * SECOND
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
TRACE_START = 600 * SECOND
AFTER_TRACE = 2**63 - 1

# Event codes of machine_events.
ADD, REMOVE, UPDATE = range(3)

# Event codes of job_events and task_events. Codes 7 and 8 are updates that do not change the state.
SUBMIT, SCHEDULE, EVICT, FAIL, FINISH, KILL, LOST = range(7)

# Comparison operators of task_constraints.
EQUAL, NOT_EQUAL, LESS_THAN, GREATER_THAN = range(4)

JOB_KEY = ("job_id",)
TASK_KEY = ("job_id", "task_index")
MACHINE_KEY = ("machine_id",)


class Resource(NamedTuple):
    """Column names for one resource in task_events, task_usage and machine_events."""

    name: str
    request: str
    usage: str
    capacity: str | None


CPU = Resource("cpu", "cpu_request", "cpu_rate", "cpus")
MEMORY = Resource("mem", "memory_request", "canonical_memory_usage", "memory")
DISK = Resource("disk", "disk_space_request", "local_disk_space_usage", None)
RESOURCES = (CPU, MEMORY, DISK)
MACHINE_RESOURCES = (CPU, MEMORY)

# Column names and Spark types of each log, in CSV field order.
LOG_SCHEMAS = {
    "machine_events": {
        "time_us": "bigint",
        "machine_id": "bigint",
        "event_type": "int",
        "platform_id": "string",
        "cpus": "double",
        "memory": "double",
    },
    "machine_attributes": {
        "time_us": "bigint",
        "machine_id": "bigint",
        "attribute_name": "string",
        "attribute_value": "string",
        "attribute_deleted": "boolean",
    },
    "job_events": {
        "time_us": "bigint",
        "missing_info": "int",
        "job_id": "bigint",
        "event_type": "int",
        "user_hash": "string",
        "scheduling_class": "int",
        "job_name": "string",
        "logical_job_name": "string",
    },
    "task_events": {
        "time_us": "bigint",
        "missing_info": "int",
        "job_id": "bigint",
        "task_index": "int",
        "machine_id": "bigint",
        "event_type": "int",
        "user_hash": "string",
        "scheduling_class": "int",
        "priority": "int",
        "cpu_request": "double",
        "memory_request": "double",
        "disk_space_request": "double",
        "different_machines_restriction": "boolean",
    },
    "task_constraints": {
        "time_us": "bigint",
        "job_id": "bigint",
        "task_index": "int",
        "comparison_operator": "int",
        "attribute_name": "string",
        "attribute_value": "string",
    },
    "task_usage": {
        "start_us": "bigint",
        "end_us": "bigint",
        "job_id": "bigint",
        "task_index": "int",
        "machine_id": "bigint",
        "cpu_rate": "double",
        "canonical_memory_usage": "double",
        "assigned_memory_usage": "double",
        "unmapped_page_cache": "double",
        "total_page_cache": "double",
        "maximum_memory_usage": "double",
        "disk_io_time": "double",
        "local_disk_space_usage": "double",
        "maximum_cpu_rate": "double",
        "maximum_disk_io_time": "double",
        "cycles_per_instruction": "double",
        "memory_accesses_per_instruction": "double",
        "sample_portion": "double",
        "aggregation_type": "boolean",
        "sampled_cpu_usage": "double",
    },
}

# Non-nullable columns of each log.
MANDATORY_COLUMNS = {
    "machine_events": ("time_us", "machine_id", "event_type"),
    "machine_attributes": (
        "time_us",
        "machine_id",
        "attribute_name",
        "attribute_deleted",
    ),
    "job_events": ("time_us", "job_id", "event_type"),
    "task_events": ("time_us", "job_id", "task_index", "event_type", "priority"),
    "task_constraints": (
        "time_us",
        "job_id",
        "task_index",
        "comparison_operator",
        "attribute_name",
    ),
    "task_usage": ("start_us", "end_us", "job_id", "task_index", "machine_id"),
}

# Schemas of the logs, the catalog of their CSV layouts, and the raw lines of delivered files.
TABLE_SCHEMAS = {
    **LOG_SCHEMAS,
    "field_catalog": {
        "file_pattern": "string",
        "field_number": "int",
        "field_name": "string",
        "field_format": "string",
        "mandatory": "boolean",
    },
    "shard_lines": {
        "file_path": "string",
        "delivery": "int",
        "line_no": "bigint",
        "line_text": "string",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
