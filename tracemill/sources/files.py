"""Paths on any file system that Spark can reach: local, HDFS or an object store."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, for listings and small metadata files. Data is always read and written by Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @cached_property
    def _path(self):
        return self._class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory.

        The listing is fetched from the JVM as one string, since a Py4J call per entry would take seconds in a
        large directory.
        """
        if not (statuses := self._matches(pattern)):
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        base_dir = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(
            listing.removeprefix(f"{{{base_dir}/")
            .removesuffix("}")
            .split(f",{base_dir}/")
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def count(self, pattern: str = "*") -> int:
        """Count the entries under this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self) -> set[str]:
        """Return the top-level column names in this Parquet file's footer, skipping any with special characters."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        input_file = self._class(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, hadoop_conf)
        reader = self._class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            return set(
                re.findall(
                    r"(?m)^  \w+ \S+ (\w+)(?:;| [(={])",
                    reader.getFileMetaData().getSchema().toString(),
                )
            )
        finally:
            reader.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
