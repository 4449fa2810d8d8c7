"""As-of join: match each row to the nearest change for its key, without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.operators.running import latest


def asof_join(
    groups: KeyGroups,
    df: DataFrame,
    changes: DataFrame,
    output_col: str,
    *,
    at: str = "time_us",
    changed_at: str = "time_us",
    strict: bool = False,
    forward: bool = False,
    prefer: Column | None = None,
) -> DataFrame:
    """Add the struct ``output_col`` to each row, holding its group's latest change at or before the time ``at``.

    The struct contains the non-key columns of ``changes`` and is null if there is no match. ``forward``
    selects the earliest change at or after that time instead; ``strict`` excludes exact time matches.
    Ties between simultaneous changes are broken by the highest ``prefer`` value.

    Both sides are unioned and sorted together, so the cost is that of a sort rather than a range join.
    """
    direction = -1 if forward else 1
    value_cols = [name for name in changes.columns if name not in groups.columns]
    left = df.withColumns({"_at": F.col(at) * direction, "_turn": F.lit(0)})
    right = changes.select(
        *groups.columns,
        (F.col(changed_at) * direction).alias("_at"),
        F.lit(1 if strict else -1).alias("_turn"),
        (F.lit(0) if prefer is None else prefer).alias("_prefer"),
        F.struct(*value_cols).alias("_change"),
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    matched = groups.scan(
        combined, ["_at", "_turn", "_prefer"], **{output_col: latest("_change")}
    )
    return matched.filter(F.col("_turn") == 0).select(*df.columns, output_col)
