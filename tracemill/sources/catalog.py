"""The field catalog, which defines the file pattern and CSV schema of each log."""

import re
from collections.abc import Iterable, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.schema import LOG_SCHEMAS, MANDATORY_COLUMNS, TABLE_SCHEMAS
from tracemill.sources.files import Location

# Maps catalog field formats to Spark types.
SPARK_TYPES = {
    "LONG": "bigint",
    "INTEGER": "int",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
}

# Map the column names, field names and string formats in published catalog files to their internal names.
_PUBLISHED_COLUMN_ALIASES = {"content": "field_name", "format": "field_format"}
_PUBLISHED_FIELD_ALIASES = {
    "time": "time_us",
    "start_time": "start_us",
    "end_time": "end_us",
    "user": "user_hash",
}
_PUBLISHED_FORMAT_ALIASES = {
    "STRING_HASH": "STRING",
    "STRING_HASH_OR_INTEGER": "STRING",
}
_BOOLEAN_LITERALS = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}


class Field(NamedTuple):
    name: str
    format: str
    mandatory: bool


class Layout(NamedTuple):
    """A log's file pattern and ordered fields. ``?`` matches a digit and ``*`` any text within a path segment."""

    file_pattern: str
    fields: tuple[Field, ...]

    @property
    def log(self) -> str:
        return self.file_pattern.split("/")[0]

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: SPARK_TYPES[field.format] for field in self.fields}

    @property
    def glob(self) -> str:
        return self.file_pattern.replace("?", "[0-9]")

    @property
    def regex(self) -> str:
        return (
            re.escape(self.file_pattern).replace(r"\?", "[0-9]").replace(r"\*", "[^/]*")
        )

    def matches(self, file_path: Column) -> Column:
        """Check whether a path, relative to the data root, is a shard of this log."""
        return file_path.startswith(f"{self.log}/") & file_path.rlike(
            rf"\A{self.regex}\z"
        )

    def position(self, name: str) -> int:
        """Return the zero-based index of a field. The name must match exactly."""
        if name not in self.columns:
            raise ValueError(f"{self.log} has no field {name!r}")
        return list(self.columns).index(name)


class Catalog:
    """The layouts of all logs. The catalog has one row per field, regardless of log size."""

    def __init__(self, layouts: Iterable[Layout]):
        self.layouts = {layout.log: layout for layout in layouts}

    @classmethod
    def from_table(cls, field_catalog: DataFrame) -> "Catalog":
        rows = field_catalog.select(*TABLE_SCHEMAS["field_catalog"]).collect()
        return cls._from_fields(
            (pattern, number, Field(*field)) for pattern, number, *field in rows
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str) -> "Catalog":
        """Read a CSV file with a header: either a field_catalog export or a catalog published with a trace.

        Published catalogs use display names such as "job ID", YES/NO, hashed string formats, and INTEGER for any width.
        """
        df = _read_csv_with_header(spark, path)
        if missing := _find_missing_columns(df):
            raise ValueError(
                f"the catalog {path} lacks the columns {', '.join(missing)}"
            )
        rows = df.select(*TABLE_SCHEMAS["field_catalog"]).fillna("").collect()
        return cls._from_fields(_parse_field(*map(str.strip, row)) for row in rows)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_root: str | Mapping[str, DataFrame],
        file: str | None = None,
    ) -> "Catalog":
        """Load the catalog from the CSV ``file``, falling back to the data root and then the standard layouts.

        In the data root, look for the field_catalog table and then for any CSV file with a catalog header.
        """
        if file:
            return cls.from_csv(spark, file)
        if isinstance(data_root, Mapping):
            return (
                cls.from_table(data_root["field_catalog"])
                if "field_catalog" in data_root
                else STANDARD_CATALOG
            )
        root = Location(spark, str(data_root))
        if (table := root / "field_catalog.parquet").exists():
            return cls.from_table(spark.read.parquet(table.path))
        csv_paths = ((root / name).path for name in root.names("*.csv"))
        catalog_path = next(
            (
                path
                for path in csv_paths
                if not _find_missing_columns(_read_csv_with_header(spark, path))
            ),
            None,
        )
        return cls.from_csv(spark, catalog_path) if catalog_path else STANDARD_CATALOG

    @classmethod
    def _from_fields(
        cls, numbered_fields: Iterable[tuple[str, int, Field]]
    ) -> "Catalog":
        by_pattern = groupby(sorted(numbered_fields), key=lambda entry: entry[0])
        return cls(
            Layout(pattern, tuple(field for _, _, field in entries))
            for pattern, entries in by_pattern
        )

    def layout(self, log: str) -> Layout:
        if log not in self.layouts:
            raise ValueError(
                f"unknown log {log!r}; the catalog has {', '.join(self.layouts)}"
            )
        return self.layouts[log]

    def log_of(self, file_path: Column) -> Column:
        """Return the name of the log whose file pattern matches the path, or null if none does."""
        return F.coalesce(
            *(
                F.when(layout.matches(file_path), log)
                for log, layout in self.layouts.items()
            )
        )


def _read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.csv(path, header=True, mode="FAILFAST")
    return df.toDF(
        *(
            _PUBLISHED_COLUMN_ALIASES.get(name, name)
            for name in map(_to_identifier, df.columns)
        )
    )


def _find_missing_columns(field_catalog: DataFrame) -> list[str]:
    return [
        name
        for name in TABLE_SCHEMAS["field_catalog"]
        if name not in field_catalog.columns
    ]


def _to_identifier(words: str) -> str:
    return re.sub(r"\W+", "_", words.strip().lower().replace("/", ""))


def _parse_field(
    pattern: str, number: str, words: str, field_format: str, mandatory: str
) -> tuple[str, int, Field]:
    name = _PUBLISHED_FIELD_ALIASES.get(_to_identifier(words), _to_identifier(words))
    field_format = _PUBLISHED_FORMAT_ALIASES.get(field_format, field_format)
    if field_format not in SPARK_TYPES or mandatory.lower() not in _BOOLEAN_LITERALS:
        raise ValueError(
            f"the catalog describes {words!r} of {pattern} as {field_format!r} and {mandatory!r}"
        )
    if (
        field_format == "INTEGER"
        and LOG_SCHEMAS.get(pattern.split("/")[0], {}).get(name) != "int"
    ):
        field_format = "LONG"
    return (
        pattern,
        int(number),
        Field(name, field_format, _BOOLEAN_LITERALS[mandatory.lower()]),
    )


def _build_standard_layout(log: str) -> Layout:
    format_by_type = {dtype: name for name, dtype in SPARK_TYPES.items()}
    fields = (
        Field(name, format_by_type[dtype], name in MANDATORY_COLUMNS[log])
        for name, dtype in LOG_SCHEMAS[log].items()
    )
    return Layout(f"{log}/part-?????-of-?????.csv.gz", tuple(fields))


STANDARD_CATALOG = Catalog(map(_build_standard_layout, LOG_SCHEMAS))


def shard_no(file_path: Column | str) -> Column:
    """Extract the shard number, which is the first number in the file name."""
    return F.regexp_extract(
        F.substring_index(file_path, "/", -1), "[0-9]+", 0
    ).try_cast("int")


def parse_shard_no(file_path: str) -> int:
    return int(re.search("[0-9]+", file_path.rsplit("/", 1)[-1]).group())
