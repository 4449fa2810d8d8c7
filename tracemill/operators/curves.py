"""Sum overlapping intervals over time, using a running sum over their endpoints (sweep line)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tracemill.functions.clock import duration_us
from tracemill.functions.columns import stack_labelled_rows
from tracemill.operators.groups import KeyGroups
from tracemill.operators.intervals import explode_endpoints
from tracemill.operators.running import (
    RunningColumn,
    group_aggregate,
    running_sum,
    next_non_null,
)

# Adding and then subtracting doubles leaves a rounding error that could push a level over a threshold.
# Each amount is therefore split into a multiple of this step, which sums exactly, and a remainder so
# small that its rounding error vanishes when the two sums are added.
_COARSE_STEP = 2.0**-24


def build_step_curve(
    groups: KeyGroups,
    intervals: DataFrame,
    amount_cols: Mapping[str, str],
    points: DataFrame | None = None,
) -> DataFrame:
    """Sum overlapping intervals into one step curve per group and resource.

    ``amount_cols`` maps each resource to its amount column; rows with a null amount are excluded from
    that curve. The result has one row per ``resource`` and segment [``start_us``, ``end_us``) between
    consecutive interval endpoints, including gaps: ``active`` counts the intervals that cover the
    segment and ``level`` sums their amounts. An interval that ends before it starts is subtracted.

    ``points`` (the group columns and ``time_us``) split the segments further. Each segment has the
    number of ``points`` at its start, and the ``first_point_us`` and ``first_edge_us`` of its curve.
    """
    time = F.col("start_us")
    point_time = F.when(F.col("points") > 0, time)
    running_cols = {
        "first_point_us": group_aggregate(F.min, point_time),
        "next_point_us": next_non_null(point_time),
    }
    curves = {}
    for name in amount_cols:
        edge_time = F.when(F.col(f"{name}_opened").isNotNull(), time)
        components = {
            **_running_sum_components(name),
            "first_edge_us": group_aggregate(F.min, edge_time),
            "next_edge_us": next_non_null(edge_time),
        }
        running_cols |= {
            f"{name}_{component}": expr for component, expr in components.items()
        }
        curves[name] = {"is_edge": edge_time.isNotNull()} | {
            component: f"{name}_{component}" for component in components
        }

    # Unpivot the resources after the scan so that they all share one sort.
    scanned = groups.scan(
        _aggregate_deltas(groups.columns, intervals, amount_cols, points),
        ["start_us"],
        **running_cols,
    )
    is_boundary = F.col("is_edge") | (
        (F.col("points") > 0) & (time > F.col("first_edge_us"))
    )
    segments = scanned.select("*", stack_labelled_rows("resource", curves)).filter(
        is_boundary & F.col("next_edge_us").isNotNull()
    )
    return segments.select(
        *groups.columns,
        "resource",
        "start_us",
        F.least("next_edge_us", "next_point_us").alias("end_us"),
        "active",
        _combine_level_components("active", "coarse", "fine").alias("level"),
        "points",
        "first_point_us",
        "first_edge_us",
    )


def _aggregate_deltas(
    keys: list[str],
    intervals: DataFrame,
    amount_cols: Mapping[str, str],
    points: DataFrame | None,
) -> DataFrame:
    """Aggregate to one row per group and timestamp. Measurements share endpoints, so the data shrinks map-side."""
    endpoints = explode_endpoints(
        intervals.select(*keys, "start_us", "end_us", *amount_cols.values())
    )
    point_count = F.lit(0)
    if points is not None:
        endpoints = endpoints.unionByName(
            points.select(*keys, "time_us"), allowMissingColumns=True
        )
        point_count = F.count_if(F.col("sign").isNull())
    active_weight = F.signum(duration_us()).cast("int")
    aggregates = [
        agg
        for name, column in amount_cols.items()
        for agg in _delta_aggregates(name, F.col(column), active_weight)
    ]
    deltas = endpoints.groupBy(*keys, "time_us").agg(
        point_count.alias("points"), *aggregates
    )
    return deltas.withColumnRenamed("time_us", "start_us")


def _delta_aggregates(name: str, amount: Column, active_weight: Column) -> list[Column]:
    """Build aggregates over signed endpoints. They are null at timestamps where no endpoint has this amount."""
    delta = F.col("sign") * amount
    coarse = F.rint(delta / _COARSE_STEP) * _COARSE_STEP
    return [
        F.sum(coarse).alias(f"{name}_coarse_step"),
        F.sum(delta - coarse).alias(f"{name}_fine_step"),
        F.sum(F.when(amount.isNotNull(), F.col("sign") * active_weight)).alias(
            f"{name}_opened"
        ),
    ]


def _running_sum_components(name: str) -> dict[str, RunningColumn]:
    delta_suffixes = {"active": "opened", "coarse": "coarse_step", "fine": "fine_step"}
    return {
        component: running_sum(f"{name}_{suffix}")
        for component, suffix in delta_suffixes.items()
    }


def _combine_level_components(
    active_col: str, coarse_col: str, fine_col: str
) -> Column:
    return F.when(F.col(active_col) > 0, F.col(coarse_col) + F.col(fine_col)).otherwise(
        0.0
    )


def with_levels_at_points(
    groups: KeyGroups,
    points: DataFrame | None,
    intervals: DataFrame,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add to each point (``time_us``) the sums of ``amount_cols`` over the intervals that cover it.

    If ``points`` is None, all interval endpoints are used. Intervals must not end before they start, and a null
    end means unbounded. An empty sum, or a sum of only nulls and zeros, is exactly 0.
    """
    aggregates = [
        agg
        for name in amount_cols
        for agg in _delta_aggregates(name, F.col(name), (F.col(name) != 0).cast("int"))
    ]
    deltas = (
        explode_endpoints(intervals)
        .dropna(subset="time_us")
        .groupBy(*groups.columns, "time_us")
        .agg(*aggregates)
    )
    timeline = deltas.withColumn("_is_point", F.lit(points is None))
    if points is not None:
        timeline = points.withColumn("_is_point", F.lit(True)).unionByName(
            timeline, allowMissingColumns=True
        )

    running_cols, levels = {}, []
    for name in amount_cols:
        components = {
            f"{name}_{component}": expr
            for component, expr in _running_sum_components(name).items()
        }
        running_cols |= components
        is_integral = isinstance(intervals.schema[name].dataType, IntegralType)
        levels.append(
            _combine_level_components(*components)
            .cast("long" if is_integral else "double")
            .alias(name)
        )
    scanned = groups.scan(timeline, ["time_us", "_is_point"], **running_cols).filter(
        "_is_point"
    )
    return scanned.select(
        *([*groups.columns, "time_us"] if points is None else points.columns), *levels
    )
