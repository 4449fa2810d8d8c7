"""Spark jobs that load and analyse the trace of a compute cluster.

A trace consists of six logs: machine events and attributes, job events, task events and constraints, and
measured task usage. ``tracemill.schema`` defines their schemas; ``python -m tracemill --help`` lists the jobs.
"""

__version__ = "0.1.0"
