"""Validation of delivered shards before loading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.scratch import materialise, new_scratch_path
from tracemill.sources.catalog import Catalog, shard_no
from tracemill.sources.lines import (
    layout_to_field_array,
    is_valid_fast_path,
    find_validation_errors,
)
from tracemill.sources.logs import DataRoot, read_log
from tracemill.sources.tables import VersionedTable

_SHARD_KEY = ["table_name", "shard_no"]


def validate_shard_lines(
    spark: SparkSession, data_root: DataRoot, quarantine_path: str | None = None
) -> DataFrame:
    """Validate every delivered line against the catalog and quarantine invalid lines with their text and reason.

    All logs are validated in a single pass with no shuffle. Returns the quarantined rows without ``line_text``.
    """
    catalog = Catalog.read(spark, data_root)
    layout_matches = [
        (layout.matches(F.col("file_path")), layout)
        for layout in catalog.layouts.values()
    ]
    passes_fast_path = F.coalesce(
        *(
            F.when(matches, is_valid_fast_path(layout))
            for matches, layout in layout_matches
        ),
        F.lit(False)
    )
    fields = F.coalesce(
        *(
            F.when(matches, layout_to_field_array(layout))
            for matches, layout in layout_matches
        )
    )

    quarantine = VersionedTable(
        spark, quarantine_path or new_scratch_path(spark, "quarantine")
    )
    quarantine.replace(
        find_validation_errors(
            read_log(spark, data_root, "shard_lines").filter(~passes_fast_path), fields
        )
    )
    return quarantine.read().drop("line_text")


def shard_inventory(spark: SparkSession, data_root: DataRoot) -> DataFrame:
    """Report which shards of each log are missing, late, redelivered or changed between deliveries.

    A shard is late if a higher-numbered shard arrived in an earlier delivery.
    """
    lines = read_log(spark, data_root, "shard_lines")
    log_name = Catalog.read(spark, data_root).log_of(F.col("file_path"))
    files = materialise(
        lines.groupBy("file_path", "delivery")
        .count()
        .withColumns({"table_name": log_name, "shard_no": shard_no("file_path")})
        .filter(F.col("table_name").isNotNull())
    )
    shards = (
        files.groupBy(*_SHARD_KEY, "delivery")
        .agg(F.sum("count").alias("lines"))
        .groupBy(*_SHARD_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivery").alias("first_delivery"),
            F.min_by("lines", "delivery").alias("line_count"),
        )
    )
    expected_shards = shards.groupBy("table_name").agg(
        F.explode(F.sequence(F.lit(0), F.max("shard_no"))).alias("shard_no")
    )
    all_shards = expected_shards.join(shards, _SHARD_KEY, "left").join(
        _find_changed_shards(lines, files, shards), _SHARD_KEY, "left"
    )

    # The window partition size is bounded by the number of shard digits in the file pattern.
    shard_desc_window = Window.partitionBy("table_name").orderBy(F.desc("shard_no"))
    is_late = F.min("first_delivery").over(shard_desc_window) < F.col("first_delivery")
    inventory = all_shards.select(*shards.columns, is_late.alias("late"), "changed")
    return inventory.fillna({"deliveries": 0, "late": False, "changed": False})


def _find_changed_shards(
    lines: DataFrame, files: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return shards whose lines differ between deliveries. Line text is shuffled only for redelivered shards."""
    redelivered_files = materialise(
        files.join(shards.filter(F.col("deliveries") > 1), _SHARD_KEY)
    )
    redelivered_lines = (
        KeyGroups.measure(["file_path"], lines)
        .within("delivery")
        .join(lines, redelivered_files)
    )
    grouped_lines = redelivered_lines.groupBy(
        *_SHARD_KEY, "deliveries", "line_no", "line_text"
    )
    delivery_counts = grouped_lines.agg(F.count_distinct("delivery").alias("seen_in"))
    return (
        delivery_counts.filter(F.col("seen_in") < F.col("deliveries"))
        .select(*_SHARD_KEY, F.lit(True).alias("changed"))
        .distinct()
    )
