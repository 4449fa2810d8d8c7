"""Aggregates that return null when undefined, instead of raising an error or returning NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemill.functions.columns import as_column


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the group's Pearson correlation coefficient, or null if either column is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the group's rows that match ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))
