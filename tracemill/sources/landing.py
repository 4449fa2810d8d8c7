"""The landing zone, where delivered shards are stored as gzipped files under their catalog paths."""

from collections import defaultdict
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.scratch import materialise
from tracemill.session import run_concurrently, get_shuffle_partitions
from tracemill.sources.catalog import Catalog, Layout
from tracemill.sources.csv_shards import FAST_GZIP_OPTIONS
from tracemill.sources.files import Location
from tracemill.sources.tables import partition_of

LINES_PER_PART = 500_000

_BYTE_ORDER_MARK = "\ufeff"


def deduplicate_shard_deliveries(shard_lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines of one log's shards, keeping only the earliest delivery of each shard."""
    lines_df = shard_lines.filter(layout.matches(F.col("file_path")))
    first_delivery_df = materialise(
        lines_df.groupBy("file_path").agg(F.min("delivery").alias("delivery"))
    )
    return (
        KeyGroups.measure(["file_path"], lines_df)
        .within("delivery")
        .join(lines_df, first_delivery_df, "left_semi")
    )


class StagedDeliveries:
    """Stages a table of delivered lines as gzipped shards in ``<root>/_incoming`` until they are landed.

    Gzip is not splittable, so each shard lands as a directory at its path, with roughly one gzipped part file per
    ``lines_per_piece`` lines. Files that match no catalog pattern are skipped.
    """

    def __init__(
        self,
        shard_lines: DataFrame,
        catalog: Catalog,
        root: str,
        lines_per_piece: int = LINES_PER_PART,
    ):
        self.spark = shard_lines.sparkSession
        self._root = Location(self.spark, root)
        self._staging = self._root / "_incoming" / uuid4().hex
        self._write(
            shard_lines.filter(catalog.log_of(F.col("file_path")).isNotNull()),
            lines_per_piece,
        )
        self._waiting = self._list_written()

    def waiting(self) -> list[int]:
        """Return the pending delivery numbers in ascending order."""
        return sorted(self._waiting)

    def land(self, delivery: int) -> None:
        """Move one delivery's shards to their final paths. Duplicates of landed shards remain in ``_incoming``."""
        shards = self._waiting.pop(delivery)

        def land_shard(file_path: str) -> None:
            with suppress(FileExistsError):
                shards[file_path].move_to(self._root / file_path)

        run_concurrently(self.spark, land_shard, shards)

    def land_all(self) -> None:
        for delivery in self.waiting():
            self.land(delivery)

    def _list_written(self) -> dict[int, dict[str, Location]]:
        """Return each shard's staging directory, keyed by delivery and then by shard path."""
        shards_by_delivery = defaultdict(dict)
        for folder in self._staging.names("delivery=*/file_path=*"):
            delivery, file_path = map(partition_of, folder.split("/"))
            shards_by_delivery[int(delivery)][file_path] = self._staging / folder
        return shards_by_delivery

    def _write(self, lines_df: DataFrame, lines_per_piece: int) -> None:
        partition_cols = ["delivery", "file_path"]
        num_writers = get_shuffle_partitions(self.spark)
        part_index = F.expr(f"(line_no - 1) div {lines_per_piece}")
        assigned_df = lines_df.withColumn(
            "writer",
            F.pmod(F.hash(*partition_cols) + part_index, F.lit(num_writers)).cast(
                "int"
            ),
        )
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols, "writer").orderBy("line_no")
        )
        # Readers strip one byte order mark (BOM) from the start of a file, so a first line with its own needs a second.
        needs_extra_bom = (row_number == 1) & F.col("line_text").startswith(
            _BYTE_ORDER_MARK
        )
        text = F.concat(
            F.when(needs_extra_bom, _BYTE_ORDER_MARK).otherwise(""), "line_text"
        )
        ordered_df = assigned_df.repartitionById(num_writers, "writer").select(
            *partition_cols, text.alias("value")
        )
        ordered_df.write.partitionBy(*partition_cols).options(**FAST_GZIP_OPTIONS).text(
            self._staging.path, compression="gzip"
        )
