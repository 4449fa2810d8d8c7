"""Exact ranks and percentiles computed from value counts, without collecting a group's values in memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import group_aggregate, running_sum


def compute_value_ranks(
    groups: KeyGroups, df: DataFrame, value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with any additional ``aggregates``.

    ``copies`` is the number of rows with that value, ``last_rank`` is the position of the last such row
    in ascending order, and ``group_size`` is the number of rows in the group.
    """
    counts = df.groupBy(*groups.columns, value_col).agg(
        F.count("*").alias("copies"), *aggregates
    )
    return groups.scan(
        counts,
        [value_col],
        last_rank=running_sum("copies"),
        group_size=group_aggregate(F.sum, "copies"),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``compute_value_ranks`` output to the value at position ceil(percent * group_size / 100)."""
    return F.min(
        F.when(
            F.col("last_rank") * 100 >= F.col("group_size") * percent, F.col(value_col)
        )
    )


def mean(value_col: str) -> Column:
    """Aggregate ``compute_value_ranks`` output to the mean of the original rows."""
    return F.sum(F.col(value_col).cast("double") * F.col("copies")) / F.sum("copies")


def mean_rank() -> Column:
    """Return the average rank of tied values for each row of ``compute_value_ranks`` output."""
    return F.col("last_rank") - (F.col("copies") - 1) / 2
