"""Select one representative row per group, and filter a corpus by the result while avoiding a full text shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.corpus import text_or_empty
from tracemill.scratch import materialise

BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


def add_bloom_filter_flag(
    df: DataFrame,
    keys_df: DataFrame,
    key: Column,
    flag_col: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where ``key`` occurs in ``keys_df``, with a few false positives.

    Uses a blocked Bloom filter. The broadcast table has one row per non-empty 64-bit word, so at most ``num_words``
    rows. The false positive rate grows with the number of keys per word.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)

    word_col = make_unique_column_name(df, "_word")
    bits_col = make_unique_column_name(df, "_bits")
    bloom_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    return joined_df.withColumn(
        flag_col, F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    ).drop(word_col, bits_col)


def select_group_representatives(
    df: DataFrame, group_col: str, largest: bool
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and a ``kept`` flag that is true for exactly one row per ``group_col`` value.

    The representative has the maximum ``doc_id`` if ``largest`` is set, otherwise the minimum. A null id is selected
    only if the group has no other. Each row with a null group key forms its own group. Groups are aggregated
    map-side and materialised, so the join back is between two plain shuffles and Spark can split skewed groups.
    """
    # Materialise to make the row ids stable, since they distinguish duplicate rows.
    numbered_df = materialise(df.withColumn("_row", F.monotonically_increasing_id()))
    non_null_key_df = numbered_df.filter(F.col(group_col).isNotNull())
    priority = F.struct(F.col("doc_id") if largest else F.bitwise_not("doc_id"), "_row")
    representatives_df = non_null_key_df.groupBy(group_col).agg(
        (F.max if largest else F.min)("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.max_by("_row", priority).alias("_winner"),
    )
    duplicate_groups_df = materialise(
        representatives_df.filter(F.col("group_size") > 1)
    )
    null_key_df = numbered_df.filter(F.col(group_col).isNull())
    return (
        non_null_key_df.join(duplicate_groups_df, group_col, "left")
        .unionByName(null_key_df, allowMissingColumns=True)
        .select(
            *df.columns,
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.coalesce("_winner", "_row") == F.col("_row")).alias("kept"),
        )
    )


def document_key() -> Column:
    """Return the join key (``tag``) that matches a decision to its document, even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` that are marked ``kept`` in ``decisions``, preserving all columns.

    ``decisions`` has one row per document, tagged with ``document_key``. If ``once`` is set, rows are also
    deduplicated by id and text. Only documents that match a Bloom filter of the dropped ids are shuffled; the rest
    go directly from the scan to the output.
    """
    decisions_df = materialise(decisions.select("tag.doc_id", "tag", "kept"))
    flag_col = make_unique_column_name(docs, "_suspect")
    key_col = make_unique_column_name(docs, "_key")
    flagged_df = add_bloom_filter_flag(
        docs,
        decisions_df.filter(~F.col("kept")),
        F.col("doc_id").cast("long"),
        flag_col,
    )
    candidates_df = flagged_df.filter(flag_col).withColumn(key_col, document_key())
    if once:
        candidates_df = candidates_df.dropDuplicates([key_col])
    retained_df = candidates_df.join(
        decisions_df.filter("kept").select(F.col("tag").alias(key_col)),
        key_col,
        "left_semi",
    ).drop(key_col)
    return flagged_df.filter(~F.col(flag_col)).union(retained_df).drop(flag_col)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
