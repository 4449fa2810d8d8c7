"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new folder, ``<table>/version=N``, and commits by adding a manifest to
``<table>/_manifests`` that lists the table's current folders. Readers use the latest manifest,
so they always see a consistent snapshot. Nothing is overwritten or deleted; ``superseded`` lists
the versions a retention job can remove. A table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracemill.sources.files import Location

VERSION_COLUMN = "version"


class Manifest(NamedTuple):
    version: int
    schema: dict
    folders: list[str]
    notes: dict


class VersionedTable:
    """A Parquet or JSON table that supports atomic overwrite, append and partition overwrite."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = Location(spark, path)
        self.file_format = file_format
        self._known_commits = 0

    def manifest(self) -> Manifest | None:
        """Return the latest committed manifest, or None if there are no commits."""
        num_commits = self._commits()
        return (
            Manifest(**json.loads(self._manifest_file(num_commits).read_text()))
            if num_commits
            else None
        )

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def current(self) -> Manifest:
        """Return the latest committed manifest, raising ``FileNotFoundError`` if the table does not exist."""
        if (manifest := self.manifest()) is None:
            raise FileNotFoundError(f"nothing is stored at {self.root.path}")
        return manifest

    def read(self) -> DataFrame:
        return self.scan(self.current()).drop(VERSION_COLUMN)

    def scan(self, manifest: Manifest) -> DataFrame:
        """Read a manifest's folders, including the ``version`` that wrote each row."""
        schema = StructType.fromJson(manifest.schema).add(VERSION_COLUMN, "long")
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.root.path)
        )
        return reader.load(
            [(self.root / folder).path for folder in manifest.folders]
        ).select(schema.names)

    def replace(self, df: DataFrame, *partition_by: str) -> None:
        """Overwrite the table with ``df``, partitioned by ``partition_by`` if given."""
        self.commit(self.stage(df, *partition_by))

    def append(self, df: DataFrame) -> None:
        """Append ``df``. A schema mismatch raises ``ValueError`` and leaves the table unchanged."""
        retained_folders = self.folders_to_extend(df.schema)
        self.commit(self.stage(df), retained_folders)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Collection[int | str]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df``, leaving other partitions unchanged."""
        retained_folders = self.folders_to_extend(df.schema, without=values)
        self.commit(self.stage(df, column), retained_folders)

    def folders_to_extend(
        self, schema: StructType, without: Collection[int | str] = ()
    ) -> list[str]:
        """Return the table's folders, excluding the partitions in ``without``. Raise if ``schema`` does not match."""
        manifest = self.manifest()
        if manifest is None:
            return []
        table_schema = StructType.fromJson(manifest.schema).simpleString()
        incoming_schema = schema.simpleString()
        if table_schema != incoming_schema:
            raise ValueError(
                f"{self.root.path} holds {table_schema}, which does not match {incoming_schema}"
            )
        excluded_partitions = set(map(str, without))
        return [
            folder
            for folder in manifest.folders
            if partition_of(folder) not in excluded_partitions
        ]

    def stage(self, df: DataFrame, *partition_by: str) -> Manifest:
        """Write ``df`` to a new version, which is not visible to readers until its manifest is committed."""
        latest = self.manifest()
        version = next(
            n
            for n in count(latest.version + 1 if latest else 1)
            if not self.version_folder(n).exists()
        )
        target = self.version_folder(version)
        df.write.option("ignoreNullFields", False).save(
            target.path, self.file_format, partitionBy=list(partition_by)
        )
        folders = [_version_folder(version)]
        if partition_by:
            pattern = "/".join(f"{column}=*" for column in partition_by)
            folders = [
                f"{_version_folder(version)}/{name}" for name in target.names(pattern)
            ]
        return Manifest(version, df.schema.jsonValue(), folders, {})

    def commit(
        self, staged: Manifest, retained_folders: Sequence[str] = (), **notes
    ) -> None:
        """Commit a snapshot made up of the staged folders and ``retained_folders`` from earlier versions."""
        manifest = staged._replace(
            folders=[*retained_folders, *staged.folders], notes=notes
        )
        self._manifest_file(self._commits() + 1).create_text(
            json.dumps(manifest._asdict(), indent=1)
        )

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the table no longer references. Manifests must not be deleted."""
        manifest = self.manifest()
        if manifest is None:
            return []
        in_use = {folder.split("/")[0] for folder in manifest.folders}
        unused = (
            int(partition_of(name))
            for name in self.root.names(f"{VERSION_COLUMN}=*")
            if name not in in_use
        )
        return [
            self.version_folder(version).path
            for version in sorted(unused)
            if version < manifest.version
        ]

    def version_folder(self, version: int) -> Location:
        return self.root / _version_folder(version)

    def _manifest_file(self, commit_number: int) -> Location:
        return self.root / "_manifests" / f"{commit_number}.json"

    def _commits(self) -> int:
        """Count commits by exponential search. Manifest numbers have no gaps, so no directory listing is needed."""
        stride = 1
        while self._manifest_file(self._known_commits + stride).exists():
            self._known_commits += stride
            stride *= 2
        while stride := stride // 2:
            if self._manifest_file(self._known_commits + stride).exists():
                self._known_commits += stride
        return self._known_commits


def partition_of(folder: str) -> str:
    """Parse the partition value from a path ending in ``<column>=<value>``."""
    return unquote(folder.rpartition("=")[2])


def _version_folder(version: int) -> str:
    return f"{VERSION_COLUMN}={version}"
