"""Bucketed tables for frequent small writes, where the cost of a write scales with the buckets it affects."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.session import get_shuffle_partitions
from tracemill.sources.tables import VERSION_COLUMN, VersionedTable, partition_of

MAX_INCREMENTS = 8
BUCKET_COLUMN = "bucket"


class BucketedTable:
    """A table hash-partitioned by ``keys``, so that a lookup of a few keys reads only their buckets.

    The first write fixes the number of ``buckets``, which defaults to its session's shuffle partitions. A table
    without keys has one bucket. Compaction is size-tiered: when a bucket exceeds ``max_increments`` folders, its
    latest folders are merged, along with preceding ones of comparable size. A row is therefore rewritten about
    once each time its bucket doubles in size, and a bucket that receives no rows is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        buckets: int | None = None,
        max_increments: int = MAX_INCREMENTS,
    ):
        self.keys = list(keys)
        self.max_increments = max_increments
        self.stored = VersionedTable(spark, path)
        self._buckets = buckets if keys else 1

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        manifest = self.stored.current()
        folders = [
            folder
            for folder in manifest.folders
            if buckets is None or _parse_bucket(folder) in buckets
        ]
        return self._visible(self.stored.scan(manifest._replace(folders=folders))).drop(
            VERSION_COLUMN, BUCKET_COLUMN
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column computed from the hash of each row's key."""
        num_buckets = (
            self._notes().get("buckets")
            or self._buckets
            or get_shuffle_partitions(df.sparkSession)
        )
        self._buckets = num_buckets
        return df.withColumn(
            BUCKET_COLUMN,
            F.pmod(F.hash(*self.keys), F.lit(num_buckets)) if self.keys else F.lit(0),
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        return {
            bucket
            for (bucket,) in self.with_bucket(df)
            .select(BUCKET_COLUMN)
            .distinct()
            .collect()
        }

    def append(self, df: DataFrame, batch_id: int | None = None) -> set[int]:
        """Append ``df`` and return the affected buckets. A retry with the last ``batch_id`` adds no rows."""
        metadata = self._notes()
        bucketed_df = self.with_bucket(df)
        retained_folders = self.stored.folders_to_extend(bucketed_df.schema)
        # Fully evaluate retried batches too, because a stream only commits its state as its rows are consumed.
        staged = self.stored.stage(self._gathered(bucketed_df), BUCKET_COLUMN)
        if batch_id is None or batch_id != metadata.get("batch_id"):
            mean_bytes = self.stored.version_folder(staged.version).size() // max(
                len(staged.folders), 1
            )
            sizes = metadata.get("sizes", []) + [mean_bytes] * len(staged.folders)
            self.stored.commit(
                staged,
                retained_folders,
                buckets=self._buckets,
                sizes=sizes,
                batch_id=batch_id,
            )
        self._merge_increments()
        return set(map(_parse_bucket, staged.folders))

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that are visible to readers."""
        return stored_df

    def _merged(self, stored_df: DataFrame, is_full_compaction: Column) -> DataFrame:
        """Return the rows to retain from the folders being compacted."""
        return stored_df

    def _merge_increments(self) -> None:
        manifest = self.stored.current()
        sizes = dict(zip(manifest.folders, manifest.notes["sizes"]))
        by_bucket = defaultdict(list)
        for folder in manifest.folders:
            by_bucket[_parse_bucket(folder)].append(folder)
        fragmented_buckets = (
            bucket
            for bucket, folders in by_bucket.items()
            if len(folders) > self.max_increments
        )
        to_compact = {
            bucket: _select_folders_to_compact(by_bucket[bucket], sizes)
            for bucket in fragmented_buckets
        }
        if not to_compact:
            return

        stored_df = self.stored.scan(
            manifest._replace(
                folders=[
                    folder for folders in to_compact.values() for folder in folders
                ]
            )
        )
        fully_compacted = [
            bucket
            for bucket, folders in to_compact.items()
            if folders == by_bucket[bucket]
        ]
        compacted_df = self._merged(
            stored_df, F.col(BUCKET_COLUMN).isin(fully_compacted)
        ).select(stored_df.drop(VERSION_COLUMN).columns)
        staged = self.stored.stage(self._gathered(compacted_df), BUCKET_COLUMN)
        compacted_bytes = {
            bucket: sum(map(sizes.pop, folders))
            for bucket, folders in to_compact.items()
        }
        new_sizes = [
            *sizes.values(),
            *(compacted_bytes[_parse_bucket(folder)] for folder in staged.folders),
        ]
        self.stored.commit(staged, list(sizes), **manifest.notes | {"sizes": new_sizes})

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket to avoid small files; Spark splits large buckets."""
        return df.hint("rebalance", BUCKET_COLUMN) if self.keys else df

    def _notes(self) -> dict:
        manifest = self.stored.manifest()
        return manifest.notes if manifest else {}


class KeyedTable(BucketedTable):
    """A merge-on-read table: upserts are appended, and reads return each key's rows from its latest version.

    Upserts are therefore idempotent.
    """

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> set[int]:
        """Replace all stored rows for the keys in ``df``, and delete keys that appear only in ``cleared``."""
        updates_df = df.withColumn("_present", F.lit(True))
        if cleared is not None:
            updates_df = updates_df.unionByName(
                cleared.select(*self.keys), allowMissingColumns=True
            )
        return self.append(updates_df)

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return self._newest(stored_df).filter("_present").drop("_present")

    def _merged(self, stored_df: DataFrame, is_full_compaction: Column) -> DataFrame:
        # Keep tombstones as long as an older folder may still contain rows for the deleted key.
        return self._newest(stored_df).filter(F.col("_present") | ~is_full_compaction)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        versioned_df = KeyGroups.measure(self.keys, stored_df).totals(
            stored_df, _newest=F.max(VERSION_COLUMN)
        )
        return versioned_df.filter(F.col(VERSION_COLUMN) == F.col("_newest")).drop(
            "_newest"
        )


def _parse_bucket(folder: str) -> int:
    return int(partition_of(folder))


def _select_folders_to_compact(folders: list[str], sizes: dict[str, int]) -> list[str]:
    """Select the last two folders, extending back while a folder is at most twice the total size of later ones."""
    start = len(folders) - 2
    while start > 0 and sizes[folders[start - 1]] <= 2 * sum(
        sizes[folder] for folder in folders[start:]
    ):
        start -= 1
    return folders[start:]
