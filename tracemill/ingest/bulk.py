"""Bulk loading of CSV shards into one typed table per log."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tracemill.ingest.warehouse import Warehouse
from tracemill.scratch import new_scratch_path
from tracemill.sources.catalog import Catalog
from tracemill.sources.landing import StagedDeliveries
from tracemill.sources.logs import DataRoot, has_log, read_log
from tracemill.sources.shards import ShardSet


def load_warehouse(
    spark: SparkSession,
    data_root: DataRoot,
    warehouse_root: str | None = None,
    logs: Sequence[str] | None = None,
    shards: Collection[int] | None = None,
    catalog_file: str | None = None,
) -> Warehouse:
    """Load the shards in ``data_root``, from either the shard_lines table or individual shard files.

    When loading from files, every log in ``logs`` must be present. If ``logs`` is omitted, no table is created for
    a missing log, so jobs that depend on it fail instead of running on empty input.
    """
    catalog = Catalog.read(spark, data_root, catalog_file)
    if logs is not None:
        catalog = Catalog(map(catalog.layout, logs))
    if has_log(spark, data_root, "shard_lines"):
        landing_root = new_scratch_path(spark, "landing")
        StagedDeliveries(
            read_log(spark, data_root, "shard_lines"), catalog, landing_root
        ).land_all()
    else:
        landing_root = data_root
        catalog = _discover_landed_logs(spark, data_root, catalog, required=logs or ())
    warehouse = Warehouse(
        spark, warehouse_root or new_scratch_path(spark, "warehouse"), catalog
    )
    warehouse.load(landing_root, shards)
    return warehouse


def _discover_landed_logs(
    spark: SparkSession, data_root: DataRoot, catalog: Catalog, required: Sequence[str]
) -> Catalog:
    layouts = catalog.layouts.values() if isinstance(data_root, str) else ()
    landed_catalog = Catalog(
        layout for layout in layouts if ShardSet(spark, data_root, layout).paths
    )
    if not landed_catalog.layouts:
        raise FileNotFoundError(
            f"{data_root} holds neither shard_lines nor a file that matches the catalog"
        )
    if missing_logs := [log for log in required if log not in landed_catalog.layouts]:
        raise FileNotFoundError(
            f"{data_root} holds no shard of {', '.join(missing_logs)}"
        )
    return landed_catalog


def ingest_gzip_shards(
    spark: SparkSession,
    data_root: DataRoot,
    warehouse_root: str | None = None,
    logs: Sequence[str] | None = None,
    shards: Collection[int] | None = None,
    catalog_file: str | None = None,
) -> DataFrame:
    """Load gzipped CSV shards into typed tables, quarantine invalid lines and return a per-shard load report.

    Only the first delivery of each shard is loaded, and files that match no catalog pattern are ignored. ``logs``
    and ``shards`` restrict what is loaded. ``catalog_file`` is a CSV file that defines the layouts. If
    ``warehouse_root`` is omitted, the tables are temporary and last only for this run.
    """
    return load_warehouse(
        spark, data_root, warehouse_root, logs, shards, catalog_file
    ).shard_report()
