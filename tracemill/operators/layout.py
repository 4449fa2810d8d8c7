"""Co-locate equal keys and assign rows to output files in a single shuffle.

A per-key transformation, such as deduplication, spreads each output partition's rows over all tasks, so repartitioning
for the write shuffles the whole table again. ``FilePlan`` counts the rows first, allocates enough files to each output
partition and hashes each key to one of them. The transformation then runs in the task that writes the file::

    files = FilePlan.measure(usage, "hour_no", ["job_id", "task_index"])
    table.replace(files.distinct(), "hour_no")
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.scratch import materialise
from tracemill.session import get_advisory_partition_bytes

# Approximate compressed size of a log row. It only affects output file sizes.
_ROW_BYTES = 50
_KEY_BUCKETS = 16


@dataclass(frozen=True)
class FilePlan:
    """The output file layout for ``rows``. ``sizes`` has one row per value of the partition column ``folder``."""

    rows: DataFrame
    folder: str
    keys: tuple[str, ...]
    sizes: DataFrame

    @classmethod
    def measure(
        cls, rows: DataFrame, partition_col: str, keys: Sequence[str]
    ) -> "FilePlan":
        """Plan files of Spark's advisory partition size, reading only ``partition_col`` and ``keys``.

        Non-hot keys fill an output partition's hash buckets evenly, so a bucket half a file above the smallest is hot.
        """
        rows_per_file = get_advisory_partition_bytes(rows.sparkSession) / _ROW_BYTES
        count = F.col("count")
        window = Window.partitionBy(partition_col)
        min_count = F.when(
            F.count("*").over(window) == _KEY_BUCKETS, F.min(count).over(window)
        ).otherwise(0)
        bucket_counts = rows.groupBy(
            partition_col, _hash_bucket(keys).alias("bucket")
        ).count()
        sizes = (
            bucket_counts.withColumn(
                "hot_bucket",
                F.when(count > min_count + rows_per_file / 2, F.col("bucket")),
            )
            .groupBy(partition_col)
            .agg(
                F.sum(count).alias("_rows"),
                F.collect_list("hot_bucket").alias("_hot_buckets"),
            )
            .withColumn("_files", F.ceil(F.col("_rows") / rows_per_file))
            .withColumn(
                "_first_file",
                F.sum("_files").over(Window.orderBy(partition_col)) - F.col("_files"),
            )
        )
        return cls(rows, partition_col, tuple(keys), materialise(sizes))

    def counts(self) -> DataFrame:
        """Return the row ``count`` of each output partition, including duplicates."""
        return self.sizes.select(self.folder, F.col("_rows").alias("count"))

    def distinct(self) -> DataFrame:
        """Return the same rows as ``DataFrame.distinct``, with one Spark partition per file."""
        return self.lay_out(_deduplicate_with_window, DataFrame.distinct)

    def lay_out(
        self,
        transform: Callable[[DataFrame, list[str]], DataFrame],
        hot_transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the rows that ``transform`` keeps for each key, with one Spark partition per file.

        ``transform`` receives the rows and their grouping columns. A window over those needs no shuffle, and the writer
        reuses its sort. Hot buckets first go through ``hot_transform``, which must keep the same rows using a plan that
        Spark can aggregate map-side or split. Their remaining rows are spread over all files of their output partition.
        """
        num_files, num_hot_buckets = self.sizes.agg(
            F.sum("_files"), F.sum(F.size("_hot_buckets"))
        ).first()
        sized_df = self._with_sizes(self.rows)
        if num_hot_buckets:
            is_hot = F.array_contains(
                "_hot_buckets", _hash_bucket(self.keys)
            ).eqNullSafe(True)
            hot_df = self._with_sizes(
                hot_transform(sized_df.filter(is_hot).select(self.rows.columns))
            )
            assigned_df = self._with_file(sized_df.filter(~is_hot), self.keys).union(
                self._with_file(hot_df, self.rows.columns)
            )
        else:
            assigned_df = self._with_file(sized_df, self.keys)
        return transform(
            assigned_df.repartitionById(num_files or 1, "_file"),
            [self.folder, *self.keys, "_file"],
        ).drop("_file")

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.sizes), self.folder, "left")

    def _with_file(self, sized_df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Assign a file id by hash. Rows with a null partition value have no match in ``sizes`` and may go to any task."""
        row_hash = F.hash(*hash_cols)
        file_id = F.coalesce(
            F.col("_first_file") + F.pmod(row_hash, "_files"), row_hash
        )
        return sized_df.select(*self.rows.columns, file_id.cast("int").alias("_file"))


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))


def _deduplicate_with_window(rows: DataFrame, group: list[str]) -> DataFrame:
    """Deduplicate with a window that shares the writer's sort. An aggregate would also hold a file's rows in two hash tables."""
    window = Window.partitionBy(*group, *rows.drop(*group).columns).orderBy(*group)
    deduplicated = (
        rows.withColumn("_copy", F.row_number().over(window))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )
    # -0.0 equals 0.0, so add 0.0 to normalise the sign regardless of which duplicate was kept.
    return deduplicated.withColumns(
        {name: F.col(name) + 0.0 for name, dtype in rows.dtypes if dtype == "double"}
    )
