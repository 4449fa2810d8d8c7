"""Read and write headerless, unquoted CSV shards, plain or gzipped. Empty fields are null and booleans are 0 or 1."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.schema import to_ddl

# Shards are read only once or twice, so write speed matters more than compression ratio.
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}

# The writer quotes lines that start with the comment character, so use one that cannot occur in the data.
_VERBATIM_CSV_OPTIONS = {
    "quote": "",
    "comment": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_shards(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read a file, a glob pattern or a directory tree using the schema in ``columns``.

    This is the fast path for shards known to be valid; unparsable values become null.
    ``read_log`` and ``tracemill.ingest`` validate every line and exclude malformed ones.
    """
    storage_types = {
        name: "int" if dtype == "boolean" else dtype for name, dtype in columns.items()
    }
    df = spark.read.csv(
        path, schema=to_ddl(storage_types), quote="", recursiveFileLookup=True
    )
    return df.selectExpr(
        [f"cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()]
    )


def write_csv_shards(
    rows: DataFrame, folder: str, columns: dict[str, str], gzipped: bool
) -> None:
    """Append ``rows`` to ``folder`` as one shard per partition, with fields in the order of ``columns``."""
    csv_df = rows.select(
        [_to_csv_field(name, dtype).alias(name) for name, dtype in columns.items()]
    )
    writer = csv_df.write.mode("append").options(
        **_VERBATIM_CSV_OPTIONS, **FAST_GZIP_OPTIONS
    )
    writer.csv(folder, compression="gzip" if gzipped else "none")


def _to_csv_field(name: str, dtype: str) -> Column:
    value = F.col(name)
    if dtype == "string":
        delimiter_error = F.raise_error(
            f"{name} holds a comma or a line break, which unquoted CSV cannot carry"
        )
        return F.when(value.rlike("[,\\r\\n]"), delimiter_error).otherwise(value)
    return value.cast("int") if dtype == "boolean" else value
