"""CLI entry point for ``python -m tracemill`` and ``spark-submit``."""

from tracemill.cli import main

if __name__ == "__main__":
    main()
