"""Command-line entry point for the corpus jobs: ``python -m tracemill.llm --help``."""

import argparse

from tracemill.cli import add_job_commands, main
from tracemill.jobs import get_module_jobs
from tracemill.llm import queries


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracemill.llm", description="Prepare a text corpus for training."
    )
    add_job_commands(parser, get_module_jobs(queries))
    return parser


if __name__ == "__main__":
    main(parser=build_parser())
