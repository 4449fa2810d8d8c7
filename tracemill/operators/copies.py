"""Expand rows with a count column back into duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 1000


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    A large count is first split into chunks of about its square root, which are distributed across tasks.
    """
    total = F.col(count_col)
    chunk_size = F.greatest(F.ceil(F.sqrt(total)), F.lit(_COPIES_PER_CHUNK))
    chunks = df.withColumn(
        "_before", F.explode(F.sequence(F.lit(0), total - 1, chunk_size))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_indices = F.sequence(F.lit(1), F.least(chunk_size, total - F.col("_before")))
    return repartitioned.withColumn(count_col, F.explode(copy_indices)).drop(
        count_col, "_before"
    )
