"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_event_type(*event_types: int) -> Column:
    """Return whether the row's ``event_type`` is one of the given codes."""
    return F.col("event_type").isin(*event_types)


def stack_labelled_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column | str]]
) -> Column:
    """Generate one row per entry of ``rows``, with its key in ``label_col`` and its values as named columns.

    Unlike ``unpivot``, this supports multiple values per row and preserves the input partitioning.
    """
    structs = []
    for key, values in rows.items():
        fields = [
            part for name, value in values.items() for part in (F.lit(name), value)
        ]
        structs.append(F.named_struct(F.lit(label_col), F.lit(key), *fields))
    return F.inline(F.array(structs))
