"""Arithmetic on the trace's microsecond timestamps. Uses 64-bit integers because doubles would lose precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemill.functions.columns import as_column
from tracemill.schema import AFTER_TRACE, SECOND, TRACE_START


def period_index(time_us: Column | str, period_us: int) -> Column:
    """Return the index of the ``period_us``-microsecond period that contains ``time_us``."""
    return F.call_function("div", time_us, F.lit(period_us))


def period_start(time_us: Column | str, period_us: int) -> Column:
    """Truncate ``time_us`` to a multiple of ``period_us``."""
    return period_index(time_us, period_us) * period_us


def clamp_to_trace_start(time_us: Column | str) -> Column:
    """Return the later of ``time_us`` and ``TRACE_START``."""
    return F.greatest(time_us, F.lit(TRACE_START))


def has_event_time() -> Column:
    """Check that an event has a real timestamp rather than the ``AFTER_TRACE`` sentinel."""
    return F.col("time_us") < AFTER_TRACE


def has_positive_duration() -> Column:
    """Check that an interval starts before it ends."""
    return F.col("start_us") < F.col("end_us")


def has_finite_duration() -> Column:
    """Check that an interval has a positive duration and a known end time."""
    return has_positive_duration() & (F.col("end_us") < AFTER_TRACE)


def duration_us() -> Column:
    return F.col("end_us") - F.col("start_us")


def resource_seconds(amount: Column | str) -> Column:
    """Return the aggregate sum of ``amount`` times the interval duration in seconds, or 0 if the sum is null."""
    return F.coalesce(F.sum(as_column(amount) * duration_us()) / SECOND, F.lit(0.0))
