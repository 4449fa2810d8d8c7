"""Window functions over window partitions that are too large for a single Spark task.

Range partitioning splits the rows into evenly sized slices regardless of time skew. Each slice is
evaluated independently and then combined with a carry derived from the one-row summaries of the
other slices. The result matches a standard window wherever the slice boundaries fall.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.running import RunningColumn
from tracemill.scratch import materialise
from tracemill.session import get_shuffle_partitions


def scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningColumn],
) -> DataFrame:
    """Add running columns using a standard window, which processes each key in a single Spark task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: spec.in_slice(spec.value, window) for name, spec in columns.items()}
    )


def scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningColumn],
    rows_per_slice: int,
) -> DataFrame:
    """Add the same columns as ``scan_unsliced``, in slices of about ``rows_per_slice`` rows.

    The number of slices is capped at the number of shuffle partitions.
    """
    materialised = materialise(df)
    num_slices = min(
        materialised.count() // rows_per_slice, get_shuffle_partitions(df.sparkSession)
    )
    if num_slices < 2:
        # A hot key in the source log often has few rows left after aggregation.
        return scan_unsliced(materialised, keys, order_by, columns)

    # Break ties by position in the materialised files, so even a large run of duplicates can be split.
    with_row_id = materialised.withColumn("_row", F.monotonically_increasing_id())
    range_partitioned = with_row_id.repartitionByRange(
        num_slices, *keys, *order_by, "_row"
    )
    # Range boundaries are sampled. Materialising keeps them stable for both readers below and for task retries.
    sliced = materialise(
        range_partitioned.withColumn("_slice", F.spark_partition_id()).drop("_row")
    )

    slice_keys = ["_slice", *keys]
    by_slice = sliced.repartitionById(num_slices, "_slice")
    local_results = scan_unsliced(by_slice, slice_keys, order_by, columns).withColumn(
        "_piece", F.struct(*slice_keys)
    )
    carries = F.broadcast(_compute_slice_carries(sliced, keys, order_by, columns))
    combined_columns = {
        name: spec.combine(F.col(name), F.col(f"_{name}_in"))
        for name, spec in columns.items()
    }
    result = local_results.join(carries, "_piece", "left").withColumns(combined_columns)
    return result.select(*dict.fromkeys([*df.columns, *columns]))


def _compute_slice_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningColumn],
) -> DataFrame:
    """Return one carry row per slice and key for keys that span slices, so at most two rows per slice."""
    summaries = [
        spec.summarise(spec.value, F.struct(*order_by)).alias(name)
        for name, spec in columns.items()
    ]
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("_slice")
    carries = [
        spec.across_slices(F.col(name), ordered_window).alias(f"_{name}_in")
        for name, spec in columns.items()
    ]
    return (
        sliced.groupBy("_slice", *keys)
        .agg(*summaries)
        .select(
            F.struct("_slice", *keys).alias("_piece"),
            *carries,
            F.count("*").over(key_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )
