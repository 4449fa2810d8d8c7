"""Window functions that return the same result when a window partition is split into slices.

Each defines how to evaluate it within a slice, how to reduce a slice to one summary value, how to
derive a slice's carry from the other slices' summaries, and how to combine that with the local result.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tracemill.functions.columns import as_column

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

WindowFunction = Callable[[Column, WindowSpec], Column]


class RunningColumn(NamedTuple):
    value: Column
    in_slice: WindowFunction
    summarise: Callable[[Column, Column], Column]
    across_slices: WindowFunction
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningColumn:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return RunningColumn(
        value=F.coalesce(value, F.lit(0)),
        in_slice=_over_frame(F.sum, _CUMULATIVE_FRAME),
        summarise=_order_insensitive(F.sum),
        across_slices=_over_frame(F.sum, _PRECEDING_FRAME),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column | None = None) -> RunningColumn:
    """Count all rows, or those matching ``condition``, up to and including the current row."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_bit_or(value: Column | str) -> RunningColumn:
    """Return the cumulative bitwise OR up to and including the current row, treating nulls as 0."""
    return RunningColumn(
        value=F.coalesce(value, F.lit(0)),
        in_slice=_over_frame(F.bit_or, _CUMULATIVE_FRAME),
        summarise=_order_insensitive(F.bit_or),
        across_slices=_over_frame(F.bit_or, _PRECEDING_FRAME),
        combine=lambda local, carry: local.bitwiseOR(F.coalesce(carry, F.lit(0))),
    )


def latest(value: Column | str) -> RunningColumn:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningColumn(
        value=as_column(value),
        in_slice=_over_frame(_last_non_null, _CUMULATIVE_FRAME),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        across_slices=_over_frame(_last_non_null, _PRECEDING_FRAME),
        combine=F.coalesce,
    )


def next_non_null(value: Column | str) -> RunningColumn:
    """Return the first non-null value after the current row."""
    return RunningColumn(
        value=as_column(value),
        in_slice=_over_window(_lead_ignore_nulls),
        summarise=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        across_slices=_over_window(_lead_ignore_nulls),
        combine=F.coalesce,
    )


def preceding_max(value: Column | str) -> RunningColumn:
    """Return the maximum over all preceding rows, excluding the current row."""
    window_max = _over_frame(F.max, _PRECEDING_FRAME)
    return RunningColumn(
        as_column(value), window_max, _order_insensitive(F.max), window_max, F.greatest
    )


def previous_row(*columns: str) -> RunningColumn:
    """Return a struct of ``columns`` from the previous row, or null for the first row."""
    return RunningColumn(
        F.struct(*columns),
        _over_window(F.lag),
        F.max_by,
        _over_window(F.lag),
        F.coalesce,
    )


def next_row(*columns: str) -> RunningColumn:
    """Return a struct of ``columns`` from the next row, or null for the last row."""
    return RunningColumn(
        F.struct(*columns),
        _over_window(F.lead),
        F.min_by,
        _over_window(F.lead),
        F.coalesce,
    )


def group_aggregate(
    aggregate: Callable[[Column], Column], value: Column | str
) -> RunningColumn:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over the entire window partition."""
    unbounded_aggregate = _over_frame(aggregate, _UNBOUNDED_FRAME)
    return RunningColumn(
        value=as_column(value),
        in_slice=unbounded_aggregate,
        summarise=_order_insensitive(aggregate),
        across_slices=unbounded_aggregate,
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _lead_ignore_nulls(value: Column) -> Column:
    """Return ``lead(value) IGNORE NULLS``. An unbounded following frame would take quadratic time."""
    offset = F.lit(1)
    default = F.lit(None)
    ignore_nulls = F.lit(True)
    return F.call_function("lead", value, offset, default, ignore_nulls)


def _over_frame(
    aggregate: Callable[[Column], Column], frame: tuple[int, int]
) -> WindowFunction:
    return lambda value, window: aggregate(value).over(window.rowsBetween(*frame))


def _over_window(offset_func: Callable[[Column], Column]) -> WindowFunction:
    return lambda value, window: offset_func(value).over(window)


def _order_insensitive(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda value, _sort_key: aggregate(value)
