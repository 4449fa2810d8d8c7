"""Warehouse tables for loaded logs. Bulk and incremental loads share the same tables and record of loaded shards."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.session import run_concurrently
from tracemill.sources.catalog import Catalog, Layout, parse_shard_no
from tracemill.sources.lines import find_invalid_lines, classify_lines
from tracemill.sources.shards import ShardSet
from tracemill.sources.tables import Manifest, VersionedTable


class Warehouse:
    """Typed tables at ``<root>/<log>``, with invalid lines at ``<root>/quarantine/<log>``, partitioned by shard.

    Each table's manifest lists its shards, so data and load state are committed atomically and an interrupted load
    never loses or duplicates rows. The root can be passed to any analysis or report as its data root.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        self.spark = spark
        self.root = root
        self.catalog = catalog

    def table(self, log: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{log}")

    def quarantine(self, log: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/quarantine/{log}")

    def loaded_shards(self, log: str) -> set[str]:
        manifest = self.table(log).manifest()
        return set(manifest.notes.get("shards", ())) if manifest else set()

    def load(self, landing_root: str, shards: Collection[int] | None = None) -> None:
        """Load the landed shards of every log in the catalog, optionally filtered by shard number.

        The load is idempotent: reloading a shard overwrites it and leaves the other shards unchanged.
        """

        def load_log(layout: Layout) -> None:
            shard_set = ShardSet(self.spark, landing_root, layout)
            self._store(
                shard_set,
                {
                    path
                    for path in shard_set.paths
                    if shards is None or parse_shard_no(path) in shards
                },
            )

        run_concurrently(self.spark, load_log, self.catalog.layouts.values())

    def load_new(
        self, log: str, landing_root: str, delivery: int | None = None
    ) -> None:
        """Load a log's unprocessed shards, regardless of shard number, and tag their rows with ``delivery``."""
        shard_set = ShardSet(self.spark, landing_root, self.catalog.layout(log))
        if (new_paths := shard_set.paths - self.loaded_shards(log)) or not self.table(
            log
        ).exists():
            self._store(shard_set, new_paths, delivery)

    def shard_report(self) -> DataFrame:
        """Return each stored shard's loaded, rejected and null counts, and the range of its first field (a timestamp)."""
        line_stats = reduce(
            DataFrame.unionByName, map(self._line_facts, self.catalog.layouts.values())
        )
        return line_stats.groupBy("file_path", "table_name", "shard_no").agg(
            F.count("nulls").alias("rows_loaded"),
            F.count_if(F.col("nulls").isNull()).alias("rows_rejected"),
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_values"),
            F.min("time_us").alias("min_time_us"),
            F.max("time_us").alias("max_time_us"),
        )

    def _store(
        self, shard_set: ShardSet, paths: set[str], delivery: int | None = None
    ) -> None:
        """Read, decompress and validate each line once, writing valid and invalid lines to separate partitions in one job."""
        layout = shard_set.layout
        table = self.table(shard_set.layout.log)
        classified = classify_lines(shard_set.lines(paths), layout).withColumn(
            "delivery", F.lit(delivery).cast("int")
        )
        schema = classified.drop("is_good", "line_text").schema
        retained_folders = table.folders_to_extend(schema, without=paths)
        staged_manifest = table.stage(classified, "is_good", "file_path")

        rejected = table.scan(
            _filter_manifest_by_validity(staged_manifest, "false")
        ).select("file_path", "shard_no", "line_text")
        self.quarantine(layout.log).replace_partitions(
            find_invalid_lines(rejected, layout), "file_path", paths
        )
        valid_manifest = _filter_manifest_by_validity(staged_manifest, "true")._replace(
            schema=schema.jsonValue()
        )
        table.commit(
            valid_manifest,
            retained_folders,
            shards=sorted(self.loaded_shards(layout.log) | paths),
        )

    def _line_facts(self, layout: Layout) -> DataFrame:
        """Return one row per log line; ``nulls`` and ``time_us`` are null for rejected lines."""
        null_count_expr = " + ".join(
            f"int(`{name}` IS NULL)" for name in layout.columns
        )
        stat_exprs = (
            f"{null_count_expr} AS nulls",
            f"`{layout.fields[0].name}` AS time_us",
        )
        loaded = (
            self.table(layout.log)
            .read()
            .selectExpr("file_path", "shard_no", *stat_exprs)
        )
        rejected = self.quarantine(layout.log).read().select("file_path", "shard_no")
        return loaded.unionByName(rejected, allowMissingColumns=True).withColumn(
            "table_name", F.lit(layout.log)
        )


def _filter_manifest_by_validity(manifest: Manifest, is_good: str) -> Manifest:
    return manifest._replace(
        folders=[
            folder for folder in manifest.folders if f"/is_good={is_good}/" in folder
        ]
    )
