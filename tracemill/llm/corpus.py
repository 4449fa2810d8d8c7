"""Corpus table readers and column expressions shared by the operators."""

import os
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file, by default under ``$TOKENIZER_DIR``. It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def texts(docs: DataFrame, tag: Column | None = None) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that other input columns cannot collide with an operator's.

    ``tag`` is an optional expression over ``docs`` that is passed through to each result row.
    """
    tag_columns = [] if tag is None else [tag.alias("tag")]
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *tag_columns,
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise inline it into every loop iteration."""
    return F.transform(F.array(value), func)[0]
