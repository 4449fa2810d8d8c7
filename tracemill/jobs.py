"""Discovery of the library's jobs and live tables, used by the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from tracemill.streaming.live import LiveTable

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "ingest", "reports", "streaming", "learning", "drilldowns")


def discover_jobs() -> dict[str, Job]:
    """Return all public functions that take ``spark`` and ``data_root`` and return a DataFrame, keyed by job name."""
    return {
        job_name(member): member for member in _iter_public_members() if _is_job(member)
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        job_name(member): member
        for member in _iter_module_members(module)
        if _is_job(member)
    }


def discover_live_tables() -> dict[str, type[LiveTable]]:
    classes = (
        member
        for member in _iter_public_members()
        if inspect.isclass(member) and not inspect.isabstract(member)
    )
    return {
        member.__name__: member for member in classes if issubclass(member, LiveTable)
    }


def job_name(job: Job) -> str:
    return job.__name__.removeprefix("run_")


def load_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the same tables, or None if it has no exact SQL equivalent.

    Reference queries are stored in the ``sql`` directory next to each job. They favour simplicity over
    performance, and the tests compare job output against their results.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{job_name(job)}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _iter_public_members() -> Iterator[object]:
    for package in (importlib.import_module(f"tracemill.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield from _iter_module_members(importlib.import_module(module.name))


def _iter_module_members(module: ModuleType) -> Iterator[object]:
    """Yield the public members defined in ``module``, excluding imports."""
    for name, member in vars(module).items():
        if (
            not name.startswith("_")
            and getattr(member, "__module__", None) == module.__name__
        ):
            yield member


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_root"]
        and signature.return_annotation is DataFrame
    )
