import math
import random

import pytest
from pyspark.sql import functions as F

from tracemill.functions.clock import period_index
from tracemill.functions.rounding import round_exact
from tracemill.functions.statistics import correlation
from tracemill.schema import AFTER_TRACE, HOUR


@pytest.mark.parametrize("places", [0, 2, 3, 4, 7])
def test_round_exact_matches_python_round_at_and_near_ties(spark, places):
    ties = [(2 * k + 1) / (2 * 10**places) for k in range(-500, 5000)]
    neighbours = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    rng = random.Random(places)
    values = (
        ties
        + neighbours
        + [rng.random() * 10 ** rng.randint(-9, 18) for _ in range(5000)]
        + [0.0, 1e308]
    )

    rows = (
        spark.createDataFrame(values, "double")
        .select("value", round_exact(F.col("value"), places))
        .collect()
    )
    assert [
        (value, actual) for value, actual in rows if actual != round(value, places)
    ] == []


def test_round_exact_rejects_unsupported_precision(spark):
    with pytest.raises(ValueError):
        round_exact(F.lit(0.5), 8)


def test_period_index_is_exact_beyond_double_precision(spark):
    before_boundary_us = AFTER_TRACE // HOUR * HOUR - 1
    assert (
        spark.range(1).select(period_index(F.lit(before_boundary_us), HOUR)).first()[0]
        == AFTER_TRACE // HOUR - 1
    )


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(50).select("id", F.lit(0.1).alias("constant"))
    assert df.agg(
        correlation("id", "constant"), correlation("id", -F.col("id"))
    ).first() == (None, pytest.approx(-1))
