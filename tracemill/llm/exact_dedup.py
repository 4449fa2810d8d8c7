"""Exact deduplication by progressive refinement: group by length, then by prefix hash, then by full-text hash."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.corpus import ascii_lower, texts
from tracemill.llm.selection import (
    BLOOM_FILTER_WORDS,
    document_key,
    select_group_representatives,
    add_bloom_filter_flag,
    filter_kept_documents,
)
from tracemill.scratch import materialise

PREFIX_CHARS = 256


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    prefix_chars: int = PREFIX_CHARS,
    filter_words: int = BLOOM_FILTER_WORDS,
    tag: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``keep_id`` and ``group_size`` of its duplicate group, and a ``kept`` flag.

    Texts are duplicates if they are identical after ``normalise``, which must map each character independently and
    preserve its byte length. A text skips the later stages once it is unique by length, or by length and its first
    ``prefix_chars`` characters. Only the remaining candidates are fully normalised and compared by SHA-256. Each stage
    identifies the previous stage's candidates with a Bloom filter of ``filter_words`` words, so no text is shuffled;
    a false positive costs one extra hash and does not affect the result.

    The row with the largest id is kept. Null text is treated as empty. Repeated rows are all counted, but only one is
    kept. A null id is kept only if its group has no non-null id. Other columns are ignored unless used by ``tag``.
    """
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, normalise(F.substring("text", 1, prefix_chars)))
    full_hash = F.unhex(F.sha2(normalise(F.col("text")), 256))

    grouped = texts(docs, tag).withColumn("group", length)
    for refined_key in (prefix_hash, full_hash):
        grouped = _refine_duplicate_groups(grouped, refined_key, filter_words)
    return select_group_representatives(
        grouped.drop("text"), "group", largest=True
    ).drop("group")


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, tag=document_key(), **options), once=True
    )


def _refine_duplicate_groups(
    df: DataFrame, refined_key: Column, filter_words: int
) -> DataFrame:
    """Replace ``group`` with ``refined_key`` where several rows share it. Rows known to be unique get a null group."""
    duplicate_groups = materialise(
        df.groupBy("group").agg(F.count("group").alias("texts")).filter("texts > 1")
    )
    flagged = add_bloom_filter_flag(
        df, duplicate_groups, F.col("group"), "is_shared", filter_words
    )
    is_candidate = F.col("group").isNotNull() & F.col("is_shared")
    return flagged.withColumn("group", F.when(is_candidate, refined_key)).drop(
        "is_shared"
    )
