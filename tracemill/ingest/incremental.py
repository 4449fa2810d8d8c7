"""Incremental loading of a log's shards as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.ingest.warehouse import Warehouse
from tracemill.schema import CPU
from tracemill.scratch import new_scratch_path
from tracemill.sources.catalog import Catalog
from tracemill.sources.landing import StagedDeliveries
from tracemill.sources.logs import DataRoot, read_log


def ingest_incremental(
    spark: SparkSession,
    data_root: DataRoot,
    warehouse_root: str | None = None,
    log: str = "task_usage",
    catalog_file: str | None = None,
) -> DataFrame:
    """Land each delivery in turn, load its new shards and return statistics for each loaded shard.

    Resumes from the current warehouse state; bulk-loaded shards have a null ``delivery``. ``catalog_file`` is a CSV
    file that defines the layouts. ``cpu_rate_sum`` is a checksum for the usage log and is 0 for other logs.
    """
    layout = Catalog.read(spark, data_root, catalog_file).layout(log)
    warehouse = Warehouse(
        spark, warehouse_root or new_scratch_path(spark, "warehouse"), Catalog([layout])
    )
    landing_root = f"{warehouse.root}/landing"
    deliveries = StagedDeliveries(
        read_log(spark, data_root, "shard_lines"), warehouse.catalog, landing_root
    )
    pending_deliveries = deliveries.waiting()
    for delivery in pending_deliveries:
        deliveries.land(delivery)
        warehouse.load_new(log, landing_root, delivery)
    # A final load picks up any shards that landed during the previous one; normally there are none.
    warehouse.load_new(log, landing_root, max(pending_deliveries, default=0) + 1)

    cpu_rate = F.col(CPU.usage) if CPU.usage in layout.columns else F.lit(0.0)
    return (
        warehouse.table(log)
        .read()
        .groupBy("file_path", "shard_no", "delivery")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.coalesce(F.sum(cpu_rate), F.lit(0.0)).alias("cpu_rate_sum"),
        )
    )
