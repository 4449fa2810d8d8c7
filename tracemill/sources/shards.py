"""Discover and read a log's shard files. Shared by analyses and ingestion so that both see the same data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.session import get_shuffle_partitions
from tracemill.sources.catalog import Layout, shard_no
from tracemill.sources.files import Location

MAX_GZIP_BYTES_PER_TASK = 256 * 2**20

_GZIP_SUFFIX = ".gz"


class ShardSet:
    """The shards under ``root`` that match a layout, each a file or a directory of part files, optionally gzipped.

    A shard is identified by its catalog path regardless of compression. If both forms exist, as they do during
    decompression, the gzipped one takes precedence.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._root = Location(spark, root)
        self._unzipped = layout._replace(
            file_pattern=layout.file_pattern.removesuffix(_GZIP_SUFFIX)
        )
        self._suffix = layout.file_pattern.removeprefix(self._unzipped.file_pattern)
        self._glob = f"{self._unzipped.glob}{{,{_GZIP_SUFFIX}}}"
        self._found = self._root.names(self._glob)
        self._stored_as = {
            name.removesuffix(_GZIP_SUFFIX) + self._suffix: name for name in self._found
        }

    @property
    def paths(self) -> set[str]:
        return set(self._stored_as)

    def lines(
        self, paths: Collection[str], max_gzip_bytes: int = MAX_GZIP_BYTES_PER_TASK
    ) -> DataFrame:
        """Read the shards at ``paths`` into the columns ``file_path``, ``shard_no`` and ``line_text``.

        Gzip is not splittable, so lines from oversized files are repartitioned before they are parsed.
        """
        names = (
            [self._glob]
            if 0 < len(paths) == len(self._found)
            else [self._stored_as[path] for path in paths]
        )
        reader = self.spark.read.options(lineSep="\n", recursiveFileLookup=True)
        raw_df = reader.text([(self._root / name).path for name in names])
        stem = F.regexp_extract(
            "_metadata.file_path",
            rf"/({self._unzipped.regex})(?:\.gz)?(?:/[^/]+)?\z",
            1,
        )
        file_path = F.concat(stem, F.lit(self._suffix))
        columns = (
            file_path.alias("file_path"),
            shard_no(stem).alias("shard_no"),
            F.col("value").alias("line_text"),
        )
        # Spark pushes filters on file name and size down to the file listing, so each file is opened only once.
        is_oversized = F.col("_metadata.file_name").endswith(_GZIP_SUFFIX) & (
            F.col("_metadata.file_size") > max_gzip_bytes
        )
        repartitioned_df = (
            raw_df.filter(is_oversized)
            .select(*columns)
            .repartition(get_shuffle_partitions(self.spark))
        )
        return (
            raw_df.filter(~is_oversized).select(*columns).unionByName(repartitioned_df)
        )
