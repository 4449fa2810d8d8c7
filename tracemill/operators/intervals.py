"""Operators on half-open intervals, stored in the columns ``start_us`` and ``end_us``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.clock import duration_us, period_index
from tracemill.operators.groups import KeyGroups, key_by_key
from tracemill.operators.running import (
    preceding_max,
    latest,
    running_count,
    running_sum,
    next_non_null,
)

# Grid cells are 2**n microseconds wide, for n from 24 (17 seconds) to 60 in steps of 4.
_FINEST_GRID = 24
_COARSEST_GRID = 60
_BITS_PER_GRID = 4


def split_into_periods(intervals: DataFrame, width: int, period_col: str) -> DataFrame:
    """Split non-empty intervals at multiples of ``width``, adding each segment's period index as ``period_col``."""
    periods = F.sequence(
        period_index("start_us", width), period_index(F.col("end_us") - 1, width)
    )
    period_start = F.col(period_col) * width
    return intervals.withColumn(period_col, F.explode(periods)).withColumns(
        {
            "start_us": F.greatest("start_us", period_start),
            "end_us": period_start
            + F.least(F.col("end_us") - period_start, F.lit(width)),
        }
    )


def explode_endpoints(intervals: DataFrame) -> DataFrame:
    """Return two rows per interval: ``sign`` 1 with its start as ``time_us``, and -1 with its end."""
    signed = intervals.withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    return signed.withColumn(
        "time_us",
        F.when(F.col("sign") > 0, F.col("start_us")).otherwise(F.col("end_us")),
    )


@key_by_key
def covered_periods(groups: KeyGroups, intervals: DataFrame) -> DataFrame:
    """Return the maximal contiguous periods covered by each group's non-empty intervals.

    Shared endpoints of adjacent intervals cancel out, so a long run of measurements is
    reduced to its two outer endpoints before the sort.
    """
    deltas = (
        explode_endpoints(intervals)
        .groupBy(*groups.columns, "time_us")
        .agg(F.sum("sign").alias("net"))
    )
    active_counts = groups.scan(
        deltas.filter(F.col("net") != 0), ["time_us"], active=running_sum("net")
    )
    is_start = F.col("active") == F.col("net")
    is_end = F.col("active") == 0
    periods = groups.scan(
        active_counts.filter(is_start | is_end),
        ["time_us"],
        end_us=next_non_null("time_us"),
    ).filter(is_start)
    return periods.select(*groups.columns, F.col("time_us").alias("start_us"), "end_us")


@key_by_key
def merge_intervals(
    groups: KeyGroups, intervals: DataFrame, *aggregates: Column, max_gap: int = 0
) -> DataFrame:
    """Merge intervals that overlap, touch or lie within ``max_gap``, computing ``aggregates`` per merged interval."""
    order = ["start_us", "end_us"]
    with_max_end = groups.scan(intervals, order, _reached=preceding_max("end_us"))
    is_continuation = F.col("_reached").isNotNull() & (
        F.col("start_us") - F.col("_reached") <= max_gap
    )
    # Among identical intervals, the one that starts the merged interval must still sort first.
    flagged = with_max_end.withColumn("_continues", is_continuation)
    numbered = groups.scan(
        flagged, [*order, "_continues"], _stretch=running_count(~F.col("_continues"))
    )
    bounds = [F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")]
    return (
        numbered.groupBy(*groups.columns, "_stretch")
        .agg(*bounds, *aggregates)
        .drop("_stretch")
    )


def count_points_in_intervals(
    groups: KeyGroups, intervals: DataFrame, points: DataFrame, output_col: str
) -> DataFrame:
    """Count the group's ``points`` (``time_us``) in each interval. Intervals must be disjoint and non-empty.

    A null ``end_us`` means that the interval is unbounded.
    """
    value_cols = [name for name in intervals.columns if name not in groups.columns]
    starts = intervals.select(
        *groups.columns,
        F.col("start_us").alias("time_us"),
        F.struct(*value_cols).alias("_own"),
    )
    timeline = starts.unionByName(
        points.select(*groups.columns, "time_us"), allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_point", F.col("_own").isNull())
    matched = groups.scan(
        timeline, ["time_us", "_is_point"], _interval=latest("_own")
    ).dropna(subset="_interval")
    is_contained = F.col("_is_point") & F.coalesce(
        F.col("time_us") < F.col("_interval.end_us"), F.lit(True)
    )
    counts = matched.groupBy(*groups.columns, "_interval").agg(
        F.count_if(is_contained).alias(output_col)
    )
    return counts.select(*groups.columns, "_interval.*", output_col)


def join_on_contained_start(
    groups: KeyGroups, outer: DataFrame, inner: DataFrame
) -> DataFrame:
    """Join each ``outer`` interval to the ``inner`` intervals in its group that start inside it.

    The result has the group columns and the structs ``outer`` and ``inner``. Two intervals overlap
    if and only if one starts inside the other, so this finds overlaps without a per-group cross join.

    Each outer interval is binned on the grid whose cell width is closest to its length, where it spans
    at most five cells, and each inner start probes one cell on every grid in use. The search range
    therefore scales with the outer interval's length, however short or long it is. ``outer`` is
    read twice.
    """
    keys = groups.columns
    closest_grid = (
        F.rint(F.log2(duration_us()) / _BITS_PER_GRID).cast("int") * _BITS_PER_GRID
    )
    grid = F.least(F.greatest(closest_grid, F.lit(_FINEST_GRID)), F.lit(_COARSEST_GRID))

    def cell_index(time: Column) -> Column:
        return F.call_function("shiftright", time, F.col("_grid"))

    def to_struct(intervals: DataFrame) -> Column:
        return F.struct(*intervals.drop(*keys).columns)

    cells = F.sequence(cell_index(F.col("start_us")), cell_index(F.col("end_us") - 1))
    binned_outer = outer.withColumn("_grid", grid).select(
        *keys, "_grid", F.explode(cells).alias("_cell"), to_struct(outer).alias("outer")
    )
    binned_inner = (
        inner.withColumn("_grids", outer.agg(F.collect_set(grid)).scalar())
        .withColumn("_grid", F.explode("_grids"))
        .select(
            *keys,
            "_grid",
            cell_index(F.col("start_us")).alias("_cell"),
            to_struct(inner).alias("inner"),
        )
    )
    # Spark's size estimate ignores the exploded cells, so force a sort-merge join to prevent a broadcast.
    candidates = groups.within("_grid", "_cell").join(
        binned_inner, binned_outer.hint("merge")
    )
    inner_start = F.col("inner.start_us")
    is_contained = (inner_start >= F.col("outer.start_us")) & (
        inner_start < F.col("outer.end_us")
    )
    return candidates.filter(is_contained).select(*keys, "outer", "inner")


def find_overlapping_pairs(
    groups: KeyGroups, intervals: DataFrame, id_col: str
) -> DataFrame:
    """Return each overlapping pair of non-empty intervals in a group once, as the structs ``outer`` and ``inner``.

    ``outer`` sorts first by start and then by ``id_col``, which together must be unique within a group. With hot
    keys, pairs come from a binned range join. Otherwise each group is small enough to collect into an array sorted
    by start, where an interval's matches directly follow it. The pairs are then generated in their group's
    partition and can be aggregated by group without a shuffle.
    """
    order = ["start_us", id_col]
    if groups.hot:
        outer_key, inner_key = (
            F.struct(*(f"{side}.{name}" for name in order))
            for side in ("outer", "inner")
        )
        return join_on_contained_start(groups, intervals, intervals).filter(
            outer_key < inner_key
        )
    endpoints = groups.scan(
        explode_endpoints(intervals),
        ["time_us", "sign"],
        _reach=running_count(F.col("sign") > 0),
    )
    interval_struct = F.struct(
        *order, *intervals.drop(*groups.columns, *order).columns, "_reach"
    )
    collected = (
        endpoints.filter("sign < 0")
        .groupBy(*groups.columns)
        .agg(F.sort_array(F.collect_list(interval_struct)).alias("_all"))
    )
    indexed = collected.select("*", F.posexplode("_all").alias("_place", "outer"))
    overlaps = F.slice(
        "_all",
        F.col("_place") + 2,
        (F.col("outer._reach") - F.col("_place") - 1).cast("int"),
    )
    return indexed.select(*groups.columns, "outer", F.explode(overlaps).alias("inner"))
