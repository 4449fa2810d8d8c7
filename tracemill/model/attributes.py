"""Machine attribute history and evaluation of task constraints against those attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.schema import EQUAL, GREATER_THAN, LESS_THAN, NOT_EQUAL

ATTRIBUTE_KEY = ("machine_id", "attribute_name")
CONDITION_KEY = ("comparison_operator", "attribute_name", "attribute_value")

# The latest change takes precedence. Ties go to a deletion, then to the greater value by code point.
CHANGE_ORDER = ("time_us", "attribute_deleted", "attribute_value")


def deduplicate_changes(machine_attributes: DataFrame) -> DataFrame:
    """Return one effective change per machine, attribute and timestamp."""
    return machine_attributes.groupBy(*ATTRIBUTE_KEY, "time_us").agg(
        F.max("attribute_deleted").alias("attribute_deleted"),
        F.max("attribute_value").alias("attribute_value"),
    )


def get_latest_changes(machine_attributes: DataFrame) -> DataFrame:
    """Return the latest change per machine and attribute, which may be a deletion."""
    latest_df = machine_attributes.groupBy(*ATTRIBUTE_KEY).agg(
        F.max(F.struct(*CHANGE_ORDER)).alias("change")
    )
    return latest_df.select(*ATTRIBUTE_KEY, "change.*")


def value_after_change() -> Column:
    """Return the attribute value after a change, or null if the change is a deletion."""
    return F.when(~F.col("attribute_deleted"), F.col("attribute_value"))


def as_comparable_text(value: Column | str) -> Column:
    """Normalise a value for equality comparisons by replacing null with an empty string."""
    return F.coalesce(value, F.lit(""))


def satisfies_condition(machine_value: Column) -> Column:
    """Check whether ``machine_value`` satisfies the row's condition. Unknown operators evaluate to true."""
    operator = F.col("comparison_operator")
    constraint_value = F.col("attribute_value")
    return (
        F.when(
            operator == EQUAL,
            as_comparable_text(machine_value) == as_comparable_text(constraint_value),
        )
        .when(
            operator == NOT_EQUAL,
            as_comparable_text(machine_value) != as_comparable_text(constraint_value),
        )
        .when(
            operator == LESS_THAN,
            as_comparable_number(machine_value)
            < as_comparable_number(constraint_value),
        )
        .when(
            operator == GREATER_THAN,
            as_comparable_number(machine_value)
            > as_comparable_number(constraint_value),
        )
        .otherwise(True)
    )


def as_comparable_number(value: Column) -> Column:
    """Cast a value to long for numeric comparisons. Anything other than 1 to 18 digits becomes 0."""
    return F.coalesce(
        F.when(value.rlike(r"\A[0-9]{1,18}\z"), value.try_cast("long")), F.lit(0)
    )
