"""Read a table from a data root in any supported storage format."""

from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tracemill.schema import LOG_SCHEMAS, TABLE_SCHEMAS, to_ddl
from tracemill.sources.catalog import Catalog
from tracemill.sources.files import Location
from tracemill.sources.lines import parse_valid_lines
from tracemill.sources.shards import ShardSet
from tracemill.sources.tables import VersionedTable

# A job's input: a directory path, or a mapping of table names to DataFrames the caller has already read or filtered.
DataRoot = str | Mapping[str, DataFrame]


def read_log(spark: SparkSession, data_root: DataRoot, name: str) -> DataFrame:
    """Read the table ``name`` and cast it to its declared schema.

    In a directory, it may be Parquet at ``<name>.parquet``, an ingested table ``<name>``, or a directory ``<name>``
    of CSV shards, which yields the same rows that ingestion would load. Raises if the table is missing, lacks a
    column or exists in multiple formats, since the result could otherwise be incomplete.
    """
    if name not in TABLE_SCHEMAS:
        raise ValueError(
            f"unknown table {name!r}; expected one of {', '.join(TABLE_SCHEMAS)}"
        )
    df = (
        data_root[name]
        if isinstance(data_root, Mapping)
        else _read_from_storage(Location(spark, str(data_root)), name)
    )
    if df.dtypes == list(TABLE_SCHEMAS[name].items()):
        return df
    if missing_cols := TABLE_SCHEMAS[name].keys() - {
        column.lower() for column in df.columns
    }:
        raise ValueError(f"{name} lacks the columns {', '.join(sorted(missing_cols))}")
    return df.selectExpr(
        [
            f"cast({column} AS {dtype}) AS {column}"
            for column, dtype in TABLE_SCHEMAS[name].items()
        ]
    )


def has_log(spark: SparkSession, data_root: DataRoot, name: str) -> bool:
    """Return whether the data root has an entry for this table name."""
    if isinstance(data_root, Mapping):
        return name in data_root
    root = Location(spark, str(data_root))
    return (root / f"{name}.parquet").exists() or (root / name).exists()


def _read_from_storage(root: Location, name: str) -> DataFrame:
    parquet_location = root / f"{name}.parquet"
    table = VersionedTable(root.spark, (root / name).path)
    readers: dict[str, Callable[[], DataFrame]] = {}
    if parquet_location.exists():
        readers["Parquet"] = lambda: _read_parquet(
            parquet_location, TABLE_SCHEMAS[name]
        )
    if table.exists():
        readers["a loaded table"] = table.read
    if name in LOG_SCHEMAS and table.root.count("*.{csv,gz}"):
        readers["CSV shards"] = lambda: _read_shards(root, name)
    if not readers:
        raise FileNotFoundError(
            f"{root.path} holds neither {name}.parquet nor a folder {name} with data"
        )
    if len(readers) > 1:
        raise ValueError(
            f"{root.path} holds {name} in more than one form: as {' and as '.join(readers)}"
        )
    (read,) = readers.values()
    return read()


def _read_parquet(location: Location, schema: dict[str, str]) -> DataFrame:
    """Read Parquet with an explicit schema if the first file's footer has every column; otherwise infer it.

    An explicit schema saves a Spark job, but would silently read a missing column as null.
    """
    df = location.spark.read.schema(to_ddl(schema)).parquet(location.path)
    files = df._jdf.inputFiles()
    if (
        len(files)
        and schema.keys()
        <= Location(location.spark, unquote(files[0])).parquet_columns()
    ):
        return df
    return location.spark.read.parquet(location.path)


def _read_shards(root: Location, log: str) -> DataFrame:
    """Parse the valid lines of the catalog's shards. If there are none, fall back to other names, as in exports."""
    layout = Catalog.read(root.spark, root.path).layout(log)
    for pattern in (layout.file_pattern, f"{log}/*.csv.gz"):
        if (
            shards := ShardSet(
                root.spark, root.path, layout._replace(file_pattern=pattern)
            )
        ).paths:
            return parse_valid_lines(shards.lines(shards.paths), layout)
    raise FileNotFoundError(f"{root.path} holds no CSV shards of {log}")
