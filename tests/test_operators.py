"""Test the interval, as-of join, rank and graph operators against plain Python reference results."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tracemill.operators import curves, intervals, ranks
from tracemill.operators.asof import asof_join
from tracemill.operators.copies import replicate_rows
from tracemill.operators.graphs import connected_components, find_roots
from tracemill.operators.groups import KeyGroups
from tracemill.schema import AFTER_TRACE, HOUR
from tracemill.scratch import materialise

INTERVAL_SCHEMA = "key long, start_us long, end_us long, amount double"


def create_grouped_df(spark, rows, schema):
    df = materialise(spark.createDataFrame(rows, schema))
    return KeyGroups.measure(["key"], df), df


def generate_random_intervals(count, longest):
    rng = random.Random(count)
    starts = [rng.randrange(300) for _ in range(count)]
    return [
        (rng.choice([0, 0, 1]), start, start + rng.randint(1, longest), rng.random())
        for start in starts
    ]


def test_step_curve_sums_overlaps_and_is_exactly_zero_in_gaps(either_spark):
    groups, df = create_grouped_df(
        either_spark,
        [(0, 1, 3, 0.1), (0, 2, 4, 0.2), (0, 6, 7, 0.3), (0, 5, 9, None)],
        INTERVAL_SCHEMA,
    )
    curve_df = curves.build_step_curve(groups, df, {"cpu": "amount"}).select(
        "start_us", "end_us", "active", "level"
    )

    assert_rows_equal(
        curve_df,
        [
            (1, 2, 1, 0.1),
            (2, 3, 2, 0.3),
            (3, 4, 1, 0.2),
            (4, 6, 0, 0.0),
            (6, 7, 1, 0.3),
        ],
    )
    assert curve_df.filter("active = 0").first().level == 0.0


def test_step_curve_does_not_accumulate_floating_point_error(either_spark):
    rng = random.Random(0)
    short_intervals = [
        (0, 2 * n + 1, 2 * n + 2, round(rng.random(), 4)) for n in range(6000)
    ]
    groups, df = create_grouped_df(
        either_spark, [(0, 0, 12_000, 0.3), *short_intervals], INTERVAL_SCHEMA
    )
    levels = dict(
        curves.build_step_curve(groups, df, {"cpu": "amount"})
        .select("end_us", "level")
        .collect()
    )
    assert levels == {start: 0.3 for _, start, _, _ in short_intervals} | {
        end: math.fsum([0.3, x]) for *_, end, x in short_intervals
    }


def test_step_curve_preserves_total_area(either_spark):
    rows = generate_random_intervals(200, longest=40)
    curve_df = curves.build_step_curve(
        *create_grouped_df(either_spark, rows, INTERVAL_SCHEMA), {"cpu": "amount"}
    )
    area = curve_df.agg(
        F.sum(F.col("level") * (F.col("end_us") - F.col("start_us")))
    ).first()[0]
    assert area == pytest.approx(
        sum((end - start) * amount for _, start, end, amount in rows)
    )


def test_levels_at_points_sum_the_covering_intervals(either_spark):
    rows = generate_random_intervals(100, longest=9)
    points = list(product((0, 1, 2), range(310)))
    groups, df = create_grouped_df(either_spark, rows, INTERVAL_SCHEMA)
    points_df = either_spark.createDataFrame(points, "key long, time_us long")
    result = curves.with_levels_at_points(groups, points_df, df, ["amount"])
    expected = [
        (key, t, sum(row[3] for row in rows if row[0] == key and row[1] <= t < row[2]))
        for key, t in points
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "merge", [intervals.covered_periods, intervals.merge_intervals]
)
def test_merges_overlapping_and_adjacent_intervals(either_spark, merge):
    rows = generate_random_intervals(120, longest=4) * 2
    covered = {(key, t) for key, start, end, _ in rows for t in range(start, end)}
    starts = sorted((key, t) for key, t in covered if (key, t - 1) not in covered)
    ends = sorted((key, t + 1) for key, t in covered if (key, t + 1) not in covered)
    assert_rows_equal(
        merge(*create_grouped_df(either_spark, rows, INTERVAL_SCHEMA)),
        [(*start, end[1]) for start, end in zip(starts, ends)],
    )


def test_split_into_periods_does_not_overflow_at_max_timestamp(spark):
    df = spark.createDataFrame(
        [(0, AFTER_TRACE - HOUR, AFTER_TRACE, 1.0)], INTERVAL_SCHEMA
    )
    hour_boundary = AFTER_TRACE // HOUR * HOUR
    result = intervals.split_into_periods(df, HOUR, "hour_no").select(
        "start_us", "end_us"
    )
    assert_rows_equal(
        result, [(AFTER_TRACE - HOUR, hour_boundary), (hour_boundary, AFTER_TRACE)]
    )


def test_join_on_contained_start_returns_each_pair_once_for_any_interval_length(
    either_spark,
):
    rng = random.Random(0)
    starts = [rng.randrange(2 ** rng.choice([3, 26, 34, 62])) for _ in range(150)]
    rows = [
        (i % 2, start, start + 2 ** rng.randrange(62), float(i))
        for i, start in enumerate(starts)
    ]
    rows.append((0, 0, AFTER_TRACE, -1.0))
    groups, df = create_grouped_df(either_spark, rows, INTERVAL_SCHEMA)

    result = intervals.join_on_contained_start(groups, df, df).select(
        "outer.amount", "inner.amount"
    )
    assert_rows_equal(
        result,
        [
            (a[3], b[3])
            for a, b in product(rows, rows)
            if a[0] == b[0] and a[1] <= b[1] < a[2]
        ],
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_nearest_change(either_spark, forward, strict):
    rng = random.Random(0)
    rows = [(rng.choice([0, 0, 1, 2]), rng.randrange(30)) for _ in range(90)]
    changes = [
        (rng.choice([0, 0, 1]), rng.randrange(5, 25), value) for value in range(30)
    ]

    def find_nearest_value(key, time):
        distances = [
            (change_time - time if forward else time - change_time, -value)
            for change_key, change_time, value in changes
            if change_key == key
        ]
        best = min((pair for pair in distances if pair[0] >= int(strict)), default=None)
        return best and -best[1]

    groups, df = create_grouped_df(either_spark, rows, "key long, time_us long")
    changes_df = either_spark.createDataFrame(
        changes, "key long, time_us long, value long"
    )
    joined_df = asof_join(
        groups,
        df,
        changes_df,
        "change",
        forward=forward,
        strict=strict,
        prefer=F.col("value"),
    )
    assert_rows_equal(
        joined_df.select("key", "time_us", "change.value"),
        [(*row, find_nearest_value(*row)) for row in rows],
    )


def test_replicate_rows_distributes_large_counts_across_partitions(spark):
    row_counts = [(1, 0.1, 250_001), (1, None, 2), (None, 0.1, 1)]
    result = replicate_rows(
        spark.createDataFrame(
            row_counts, "key long, value double, copies long"
        ).coalesce(1),
        "copies",
    )
    assert_rows_equal(result.groupBy("key", "value").count(), row_counts)
    assert (
        max(
            size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
        )
        < 50_000
    )


def test_percentiles_are_exact(either_spark):
    values = sorted(random.Random(0).choices(range(80), k=200))
    ranked_df = ranks.compute_value_ranks(
        *create_grouped_df(
            either_spark, [(0, value) for value in values], "key long, value long"
        ),
        "value",
    )
    result = ranked_df.agg(
        *(ranks.percentile("value", percent) for percent in (1, 50, 95, 100)),
        ranks.mean("value"),
    )
    assert_rows_equal(
        result, [(values[1], values[99], values[189], values[199], sum(values) / 200)]
    )


def test_find_roots_handles_long_chain_and_star_graphs(either_spark):
    edges = [(node + 1, node) for node in range(100)] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    result = find_roots(either_spark.createDataFrame(edges, "node long, parent long"))
    assert_rows_equal(
        result,
        [(node, 0, node) for node in range(1, 101)]
        + [(node, 1000, 1) for node in range(1001, 1200)],
    )


def test_connected_components_handles_shuffled_path_star_and_pair(either_spark):
    path = random.Random(0).sample(range(60), k=60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (901, 900),
        (900, 901),
        (7, 7),
    ]
    result = connected_components(
        either_spark.createDataFrame(edges, "node long, neighbour long")
    )
    components = {0: range(60), 100: [*range(100, 400), 500], 900: [900, 901]}
    assert_rows_equal(
        result,
        [(node, min_node) for min_node, nodes in components.items() for node in nodes],
    )
