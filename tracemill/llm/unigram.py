"""A word unigram model with exact counts, used as the baseline for the scores of a more complex model."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.batches import (
    BatchIterator,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from tracemill.scratch import materialise

PSEUDO_COUNT = 0.1
MAX_COMMON_TOKENS = 1 << 19
PARTIAL_SCORE_SCHEMA = "n_tokens long, common_log double, rare_tokens array<string>"

_MAX_COMMON_BYTES = 64
_COUNTING_SLICE_BYTES = 16 << 20


class UnigramModel(NamedTuple):
    """The ``total`` and ``distinct`` training token counts, with count tables for ``common`` and ``rare`` tokens.

    Common tokens are broadcast and looked up map-side, which avoids most of the shuffle and all of its hot keys.
    The rare token table grows with the corpus, so it is joined instead.
    """

    total: int
    distinct: int
    common: Broadcast
    rare: DataFrame


def tokenize(strings: pa.Array) -> pa.ListArray:
    """Split each text into words, lowercasing A-Z and appending an empty string as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(strings.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def fit_unigram(
    training_df: DataFrame, common_tokens: int = MAX_COMMON_TOKENS
) -> UnigramModel:
    """Count all tokens in ``text`` and broadcast up to ``common_tokens`` of the most frequent, excluding long ones."""
    partial_counts_df = map_batches(
        training_df.select("text"), _count_tokens, "token string, n long"
    )
    counts_df = materialise(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    )

    magnitude = F.floor(4 * F.log2("n")).alias("magnitude")
    histogram = sorted(
        counts_df.groupBy(magnitude).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    magnitudes, distinct_counts, total_counts = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    cutoff = int(magnitudes[np.cumsum(distinct_counts) > common_tokens].max(initial=-1))
    is_common = (magnitude > cutoff) & (F.octet_length("token") <= _MAX_COMMON_BYTES)
    common_broadcast = training_df.sparkSession.sparkContext.broadcast(
        counts_df.filter(is_common).toArrow().combine_chunks()
    )
    return UnigramModel(
        int(total_counts.sum()),
        int(distinct_counts.sum()),
        common_broadcast,
        counts_df.filter(~is_common),
    )


def score_common_tokens(common_counts: pa.Table, tokens: pa.ListArray) -> list:
    """Return the ``PARTIAL_SCORE_SCHEMA`` columns: each text's token count, common-token score and remaining tokens."""
    flat_tokens = tokens.flatten()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    vocab_indices = (
        pc.index_in(flat_tokens, value_set=common_counts["token"])
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = np.append(np.log10(common_counts["n"].to_numpy() + PSEUDO_COUNT), 0)
    rare_positions = np.flatnonzero(vocab_indices < 0)
    rare_tokens = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets).astype(np.int32),
        flat_tokens.take(rare_positions),
    )
    return [
        np.diff(offsets),
        np.add.reduceat(log_counts[vocab_indices], offsets[:-1]),
        rare_tokens,
    ]


def finish_scores(partial_scores_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Join rare token counts to turn ``PARTIAL_SCORE_SCHEMA`` into ``n_known``, ``train_tokens`` and ``base_score``."""
    numbered_df = materialise(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    matched_df = numbered_df.select(
        "row", F.explode("rare_tokens").alias("token")
    ).join(model.rare, "token")
    rare_scores_df = matched_df.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("n") + PSEUDO_COUNT)).alias("rare_log"),
    )
    doc_stats_df = numbered_df.withColumn("n_rare", F.size("rare_tokens")).drop(
        "rare_tokens"
    )

    n_unknown = F.col("n_rare") - F.coalesce("n_found", F.lit(0))
    log_numerator = (
        F.col("common_log")
        + F.coalesce("rare_log", F.lit(0.0))
        + n_unknown * F.log10(F.lit(PSEUDO_COUNT))
    )
    log_denominator = F.log10(F.lit(model.total + PSEUDO_COUNT * (model.distinct + 1)))
    return doc_stats_df.join(rare_scores_df, "row", "left").select(
        *partial_scores_df.drop("common_log", "rare_tokens").columns,
        (F.col("n_tokens") - n_unknown).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (log_numerator - F.col("n_tokens") * log_denominator).alias("base_score"),
    )


def _count_tokens(batches: BatchIterator) -> BatchIterator:
    for batch in slice_text_batches(batches, _COUNTING_SLICE_BYTES):
        yield pa.record_batch(
            pc.value_counts(tokenize(batch["text"]).flatten()).flatten(),
            names=["token", "n"],
        )
