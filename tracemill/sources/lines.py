"""Validate and parse raw CSV lines in the ``line_text`` column against a catalog layout.

Lines are split at every comma; quotes and whitespace have no special meaning. Spark's CSV reader
is too lenient for this: it skips blank lines and accepts signs, padding and 'NaN' in numbers.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.sources.catalog import SPARK_TYPES, Layout

# Regex for a non-empty field of each format. Numbers must also be in range for their type.
_FORMAT_PATTERNS = {
    "LONG": "[0-9]++",
    "INTEGER": "[0-9]++",
    "FLOAT": r"[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+",
    "BOOLEAN": "[01]",
    "STRING": "[^,]++",
}
# Length-limited patterns that only match values too short to overflow.
_FAST_PATH_PATTERNS = _FORMAT_PATTERNS | {
    "LONG": "[0-9]{1,18}+",
    "INTEGER": "[0-9]{1,9}+",
    "FLOAT": r"[0-9]{1,99}+(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]{1,2}+)?+",
}


def parse_valid_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid lines with ``line_text`` replaced by typed fields. Empty fields become null."""
    return _with_typed_fields(lines_df.filter(_is_valid(layout)), layout).drop(
        "line_text"
    )


def classify_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return all lines with typed fields and an ``is_good`` flag. Only invalid lines keep their ``line_text``."""
    flagged_df = _with_typed_fields(
        lines_df.withColumn("is_good", _is_valid(layout)), layout
    )
    return flagged_df.withColumn(
        "line_text", F.when(~F.col("is_good"), F.col("line_text"))
    )


def find_invalid_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid lines with the ``reason`` and ``field_name`` of their first error."""
    return find_validation_errors(lines_df, layout_to_field_array(layout))


def find_validation_errors(lines_df: DataFrame, fields: Column) -> DataFrame:
    """Return the lines that fail validation against the layout in ``fields``, with ``reason`` and ``field_name``."""
    return (
        lines_df.withColumn("_fault", first_validation_error(fields))
        .dropna(subset="_fault")
        .select(*lines_df.columns, "_fault.*")
    )


def parse_lines_permissive(
    lines_df: DataFrame, layout: Layout, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse the lines that have the expected field count. Empty or malformed fields become null."""
    typed_cols = []
    for name in layout.columns if field_names is None else field_names:
        position = layout.position(name)
        text = F.get("_texts", position)
        field_format = layout.fields[position].format
        typed_cols.append(
            F.when(
                _matches_format(text, field_format),
                text.try_cast(SPARK_TYPES[field_format]),
            ).alias(name)
        )
    split_df = lines_df.withColumn("_texts", _texts()).filter(
        F.size("_texts") == len(layout.fields)
    )
    return split_df.select(*lines_df.drop("line_text").columns, *typed_cols)


def is_valid_fast_path(layout: Layout) -> Column:
    """Check the whole line with a single regex that accepts nearly all valid lines and no invalid ones."""
    field_patterns = (
        f"(?:{_FAST_PATH_PATTERNS[field.format]}){'' if field.mandatory else '?+'}"
        for field in layout.fields
    )
    return F.col("line_text").rlike(rf"\A{','.join(field_patterns)}\z")


def layout_to_field_array(layout: Layout) -> Column:
    """Convert a layout's fields to the array of structs that ``first_validation_error`` expects."""
    return F.from_json(
        F.lit(json.dumps([field._asdict() for field in layout.fields])),
        "array<struct<name: string, format: string, mandatory: boolean>>",
    )


def first_validation_error(fields: Column) -> Column:
    """Return a line's first validation error as a struct of ``reason`` and ``field_name``, or null if it is valid.

    The reasons, in order of precedence: 'unknown_file' (``fields`` is null), 'field_count', 'missing_mandatory'
    and 'bad_format'. The last two report the first field that fails the check.
    """

    def first_invalid_field(is_invalid: Callable[[Column, Column], Column]) -> Column:
        invalid_names = F.zip_with(
            _texts(),
            fields,
            lambda text, field: F.when(is_invalid(text, field), field["name"]),
        )
        return F.get(F.array_compact(invalid_names), 0)

    def is_malformed(text: Column, field: Column) -> Column:
        is_well_formed = F.coalesce(
            *(
                F.when(field["format"] == name, _matches_format(text, name))
                for name in SPARK_TYPES
            )
        )
        return (text != "") & ~is_well_formed

    def build_error(reason: str, field_name: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), field_name.alias("field_name"))

    null_field = F.lit(None).cast("string")
    missing_field = first_invalid_field(
        lambda text, field: field["mandatory"] & (text == "")
    )
    malformed_field = first_invalid_field(is_malformed)
    return (
        F.when(fields.isNull(), build_error("unknown_file", null_field))
        .when(
            F.size(_texts()) != F.size(fields), build_error("field_count", null_field)
        )
        .when(
            missing_field.isNotNull(), build_error("missing_mandatory", missing_field)
        )
        .when(malformed_field.isNotNull(), build_error("bad_format", malformed_field))
    )


def _is_valid(layout: Layout) -> Column:
    return (
        is_valid_fast_path(layout)
        | first_validation_error(layout_to_field_array(layout)).isNull()
    )


def _with_typed_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    cast_exprs = [
        f"try_cast(nullif(get(_texts, {position}), '') AS {dtype}) AS `{name}`"
        for position, (name, dtype) in enumerate(layout.columns.items())
    ]
    return lines_df.withColumn("_texts", _texts()).selectExpr(
        *lines_df.columns, *cast_exprs
    )


def _texts() -> Column:
    return F.split("line_text", ",")


def _matches_format(text: Column, field_format: str) -> Column:
    matches_pattern = text.rlike(rf"\A{_FORMAT_PATTERNS[field_format]}\z")
    value = text.try_cast(SPARK_TYPES[field_format])
    return matches_pattern & (
        value < float("inf") if field_format == "FLOAT" else value.isNotNull()
    )
