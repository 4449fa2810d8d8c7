"""Machine profiles: equivalence classes of machines that evaluate the same on all given conditions.

A *feature* is the part of an attribute that conditions depend on: a string that is tested for equality, or the highest
tested threshold that its numeric value meets. The empty string represents any value, since a comparison with it is a
presence check. A profile is a set of features, so adding machines of existing kinds does not add profiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.model.attributes import (
    ATTRIBUTE_KEY,
    CONDITION_KEY,
    as_comparable_number,
    get_latest_changes,
    value_after_change,
)
from tracemill.operators.asof import asof_join
from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import running_count, running_bit_or
from tracemill.schema import EQUAL, GREATER_THAN, LESS_THAN, NOT_EQUAL
from tracemill.scratch import materialise

_BITS_PER_WORD = 64
_FEATURE_COLUMNS = ("attribute_name", "text", "threshold")


def build_exception_bitmaps(conditions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build a bitmap per condition of the machines whose result differs from that of a missing attribute.

    Bitmaps are stored as the ``bits`` of numbered words. Each bit represents ``word.weight`` machines of one profile.
    """
    condition_features = materialise(_get_condition_features(conditions))
    machine_features = materialise(
        _get_machine_features(condition_features, attributes)
    )
    feature_bits = machine_features.join(
        _assign_profile_bits(machine_features), "machine_id"
    )
    words = materialise(
        feature_bits.groupBy(*_FEATURE_COLUMNS, "word").agg(
            F.bit_or("bit").alias("bits")
        )
    )

    by_text = condition_features.join(
        words.drop("threshold"), ["attribute_name", "text"]
    )
    # A machine that meets a threshold also meets all lower ones, so take a running OR in descending threshold order.
    threshold_words = words.dropna(subset="threshold").drop("text")
    condition_words = (
        condition_features.dropna(subset="threshold")
        .join(
            threshold_words.select("attribute_name", "word").distinct(),
            "attribute_name",
        )
        .join(threshold_words, ["attribute_name", "threshold", "word"], "left")
    )
    word_groups = KeyGroups.measure(["attribute_name"], condition_features).within(
        "word"
    )
    by_threshold = word_groups.scan(
        condition_words, [-F.col("threshold")], reached=running_bit_or("bits")
    )
    return by_text.select(*CONDITION_KEY, "word", "bits").union(
        by_threshold.select(*CONDITION_KEY, "word", "reached")
    )


def _get_condition_features(conditions: DataFrame) -> DataFrame:
    """Return distinct conditions with the ``text`` or ``threshold`` at which the result differs from a missing attribute."""
    operator = F.col("comparison_operator")
    operand = F.col("attribute_value")
    threshold = F.when(operator == LESS_THAN, as_comparable_number(operand)).when(
        operator == GREATER_THAN, as_comparable_number(operand) + 1
    )
    text = F.when(operator.isin(EQUAL, NOT_EQUAL), operand)
    return conditions.select(
        *CONDITION_KEY, text.alias("text"), F.nullifzero(threshold).alias("threshold")
    ).distinct()


def _get_machine_features(
    condition_features: DataFrame, attributes: DataFrame
) -> DataFrame:
    values = (
        get_latest_changes(attributes)
        .select(*ATTRIBUTE_KEY, value_after_change().alias("text"))
        .filter("text != ''")
    )
    attribute_groups = KeyGroups.measure(
        ["attribute_name"], attributes, condition_features
    )
    text_candidates = values.withColumn("text", F.explode(F.array("text", F.lit(""))))
    text_features = attribute_groups.within("text").join(
        text_candidates, condition_features, "left_semi"
    )
    numeric_values = values.select(
        *ATTRIBUTE_KEY, as_comparable_number(F.col("text")).alias("number")
    ).filter(F.col("number") > 0)
    thresholds = condition_features.select("attribute_name", "threshold").dropna()
    matched = asof_join(
        attribute_groups,
        numeric_values,
        thresholds,
        "reached",
        at="number",
        changed_at="threshold",
    )
    return text_features.unionByName(
        matched.select(*ATTRIBUTE_KEY, "reached.threshold").dropna(),
        allowMissingColumns=True,
    )


def _assign_profile_bits(machine_features: DataFrame) -> DataFrame:
    """Pick one representative machine per profile and assign a ``word`` and ``bit`` per set bit of the profile's size."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), F.isnull("text"), *_FEATURE_COLUMNS)).alias(
            half
        )
        for half in ("high", "low")
    )
    profiles = (
        machine_features.groupBy("machine_id")
        .agg(*hashes)
        .groupBy("high", "low")
        .agg(F.min("machine_id").alias("machine_id"), F.count("*").alias("machines"))
    )
    powers = F.expr(
        "transform(sequence(0, length(bin(machines))), power -> machines & shiftleft(1L, power))"
    )
    weights = materialise(
        profiles.select("machine_id", F.explode(powers).alias("weight")).filter(
            F.col("weight") > 0
        )
    )
    numbered = KeyGroups.measure(["weight"], weights).scan(
        weights, ["machine_id"], place=running_count()
    )
    word = F.struct("weight", F.expr(f"place div {_BITS_PER_WORD}").alias("number"))
    bit = F.expr(f"shiftleft(1L, int(place % {_BITS_PER_WORD}))")
    return numbered.select("machine_id", word.alias("word"), bit.alias("bit"))
