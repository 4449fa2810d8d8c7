"""Test that hot keys are detected and split across partitions without changing window or join results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tracemill.operators import running
from tracemill.operators.groups import HOT_KEY_ROWS_CONF, KeyGroups
from tracemill.scratch import materialise

ROWS = 60_000


def get_max_partition_size(df):
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("figure").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def create_skewed_df(spark, time_col):
    """Create a DataFrame in which two thirds of the rows have key 0."""
    key_col = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") + 1)
    return materialise(
        spark.range(0, ROWS, 1, 8).select(key_col.alias("key"), time_col.alias("time"))
    )


def test_only_skewed_keys_are_hot(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "2000")
    skewed_df = create_skewed_df(session, F.col("id"))

    assert len(KeyGroups.measure(["key"], skewed_df).hot) == 1
    assert not KeyGroups.measure(["time"], skewed_df).hot
    assert not KeyGroups.measure(
        ["tenth"], skewed_df.withColumn("tenth", F.col("time") % 10)
    ).hot
    assert KeyGroups.measure([], skewed_df).hot


def test_refining_grouping_columns_can_remove_hot_keys(splitting_spark):
    skewed_df = create_skewed_df(splitting_spark, F.col("id"))
    groups = KeyGroups.measure(["key"], skewed_df)
    assert groups.within("time").hot and not groups.refined(["time"], skewed_df).hot
    assert groups.refined(["time"], skewed_df).columns == ["key", "time"]


def test_small_tables_have_no_hot_keys(spark):
    assert not KeyGroups.measure(["key"], create_skewed_df(spark, F.col("id"))).hot


def test_running_columns_match_python_reference(either_spark):
    rng = random.Random(0)
    values = [None] * 60 + [1, 2, 5]
    rows = [
        (rng.choice([0, 0, 0, 1, 2]), rng.choice([None, "a"]), time, rng.choice(values))
        for time in range(600)
    ]
    input_df = materialise(
        either_spark.createDataFrame(
            rows, "key long, side string, time long, value long"
        )
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0], row[1] or "", row[2])),
        key=lambda row: row[:2],
    ):
        group_rows = list(group)
        for i, row in enumerate(group_rows):
            window_frames = group_rows[:i], group_rows[: i + 1], group_rows[i + 1 :]
            preceding, cumulative, following = (
                [value for *_, value in frame if value is not None]
                for frame in window_frames
            )
            neighbours = [
                (group_rows[j][2],) if 0 <= j < len(group_rows) else None
                for j in (i - 1, i + 1)
            ]
            nearest_non_null = (
                cumulative[-1] if cumulative else None,
                following[0] if following else None,
            )
            aggregates = (
                sum(cumulative),
                max(preceding, default=None),
                min(cumulative + following, default=None),
            )
            expected.append((*row, i + 1, *nearest_non_null, *aggregates, *neighbours))

    result_df = (
        KeyGroups.measure(["key"], input_df)
        .within("side")
        .scan(
            input_df,
            ["time"],
            position=running.running_count(),
            latest=running.latest("value"),
            upcoming=running.next_non_null("value"),
            total=running.running_sum("value"),
            record=running.preceding_max("value"),
            least=running.group_aggregate(F.min, "value"),
            before=running.previous_row("time"),
            after=running.next_row("time"),
        )
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("time", ["id", "0"], ids=["distinct_rows", "copies"])
def test_scan_splits_hot_key_across_partitions(splitting_spark, time):
    skewed_df = create_skewed_df(splitting_spark, F.expr(time))
    numbered_df = KeyGroups.measure(["key"], skewed_df).scan(
        skewed_df, ["time"], figure=running.running_count()
    )

    assert get_max_partition_size(numbered_df) < ROWS / 5
    hot_row_count = 2 * ROWS // 3
    assert numbered_df.filter("key = 0").agg(
        F.count_distinct("figure"), F.max("figure")
    ).first() == (hot_row_count, hot_row_count)


def test_join_splits_hot_key_across_partitions(splitting_spark):
    skewed_df = create_skewed_df(splitting_spark, F.col("id"))
    key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("figure"))
    joined_df = KeyGroups.measure(["key"], skewed_df).join(
        skewed_df, key_counts_df.hint("merge")
    )

    assert get_max_partition_size(joined_df) < ROWS / 3
    assert (
        joined_df.exceptAll(skewed_df.join(key_counts_df, "key")).isEmpty()
        and joined_df.count() == ROWS
    )


def test_totals_adds_group_aggregates_to_every_row(either_spark):
    skewed_df = create_skewed_df(either_spark, F.col("id"))
    result_df = KeyGroups.measure(["key"], skewed_df).totals(
        skewed_df, size=F.count("*")
    )
    assert_rows_equal(
        result_df.groupBy("size").count(),
        [(1, ROWS // 3), (2 * ROWS // 3, 2 * ROWS // 3)],
    )
