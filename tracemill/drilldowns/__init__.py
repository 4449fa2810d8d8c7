"""Drilldowns that expose the intermediate results of the standard analyses.

Use them to trace an unexpected aggregate back to individual machines, jobs or tasks. They are
built from the same transformations as the analyses.
"""
