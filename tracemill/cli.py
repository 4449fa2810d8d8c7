"""Command-line interface: one subcommand per job, plus subcommands for incremental loads and live tables."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from functools import partial
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import SparkSession

from tracemill import scratch
from tracemill.ingest.warehouse import Warehouse
from tracemill.jobs import Job, discover_jobs, discover_live_tables
from tracemill.session import build_session
from tracemill.sources.catalog import Catalog
from tracemill.sources.results import ResultStore


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    arguments = (parser or build_parser()).parse_args(argv)
    spark = build_session(f"tracemill {arguments.command}")
    try:
        arguments.action(spark, arguments)
    finally:
        scratch.cleanup_scratch_dirs()
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracemill", description="Load and analyse the trace of a compute cluster."
    )
    subparsers = add_job_commands(parser, discover_jobs())

    command = subparsers.add_parser(
        "load_new",
        help="Load the shards of one log that have landed since the last time.",
    )
    command.set_defaults(action=_run_incremental_load)
    command.add_argument("log")
    command.add_argument(
        "landing_root", help="the folder that holds <log>/part-NNNNN-of-NNNNN.csv.gz"
    )
    command.add_argument("warehouse_root")
    command.add_argument(
        "--delivery", type=int, default=0, help="a number to mark the loaded rows with"
    )
    command.add_argument(
        "--catalog-file", help="a CSV file with the layouts of the shards"
    )

    command = subparsers.add_parser(
        "follow", help="Keep a live table current from the Parquet files in an inbox."
    )
    command.set_defaults(action=_run_live_table)
    command.add_argument("table", choices=discover_live_tables())
    command.add_argument("path", help="the folder for the table and its checkpoint")
    command.add_argument(
        "--inbox",
        help="the folder in which files arrive, under <log>/ (default: <path>/inbox)",
    )
    command.add_argument(
        "--interval",
        help="look for files this often, as in '1 minute'; by default catch up and stop",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first start (default: shuffle partitions)",
    )
    return parser


def add_job_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Job]
) -> argparse.Action:
    """Add one subcommand per job and return the subparsers action so callers can register more."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _configure_job_command(subparsers.add_parser(name, help=summary), job)
    return subparsers


def _configure_job_command(command: argparse.ArgumentParser, job: Job) -> None:
    """Use the job's docstring as the subcommand's help text and add an option for each job-specific parameter."""
    command.description = inspect.getdoc(job)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.set_defaults(action=_run_job, job=job)
    command.add_argument("data_root", help="the folder that holds the logs")
    command.add_argument(
        "--result-root", help="the folder in which to store the result as JSON"
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    for option in _get_job_options(job):
        if option.name != "result_root":
            is_output = option.name.endswith(("_root", "_path"))
            help_text = (
                "where to write; by default a working folder that goes when the run ends"
                if is_output
                else None
            )
            flag = f"--{option.name.replace('_', '-')}"
            command.add_argument(
                flag,
                default=option.default,
                help=help_text,
                **_get_argparse_kwargs(option),
            )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_root``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argparse_kwargs(option: inspect.Parameter) -> dict:
    """Derive ``add_argument`` kwargs from a type annotation such as ``int`` or ``Sequence[str] | None``."""
    arg_type = option.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = (
            member for member in get_args(arg_type) if member is not NoneType
        )
    return (
        {"type": get_args(arg_type)[0], "nargs": "+"}
        if get_args(arg_type)
        else {"type": arg_type}
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    compute = partial(arguments.job, spark, arguments.data_root, **options)
    if arguments.result_root and "result_root" not in options:
        result = ResultStore(spark, arguments.result_root).publish(
            arguments.command, compute
        )
    else:
        result = compute()
    if arguments.show:
        result.show(arguments.show, truncate=60)


def _run_incremental_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalog = Catalog.read(spark, arguments.landing_root, arguments.catalog_file)
    warehouse = Warehouse(spark, arguments.warehouse_root, catalog)
    warehouse.load_new(arguments.log, arguments.landing_root, arguments.delivery)


def _run_live_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = discover_live_tables()[arguments.table](
        spark, arguments.path, arguments.inbox
    )
    table.start(
        arguments.interval, state_partitions=arguments.state_partitions
    ).awaitTermination()
