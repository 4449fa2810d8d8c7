"""Compute exact SentencePiece BPE token counts for every prefix of a text using dynamic programming.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that
pair's text. So exactly one of the pieces that end a prefix can follow the last piece of the preceding shorter prefix,
and ``count[prefix] = count[shorter prefix] + 1``. A single pass gives the count of each prefix as if it were encoded
on its own, which truncating the token ids of the full text does not.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.batches import Ragged, map_texts, lengths_to_offsets
from tracemill.llm.corpus import texts
from tracemill.llm.lattice import (
    SPACE_MARKER,
    Lattice,
    Vocabulary,
    is_utf8_char_start,
    load_vocabulary,
)

_SLICE_BYTES = 2 << 20
_CACHE_BITS = 21
# No piece contains this character, so the text after it is encoded independently.
_SENTINEL_CHAR = "\U0010ffff"


def count_tokens(
    docs: DataFrame, model_path: str, budget: int, keep_prefixes: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and truncation point for a limit of ``budget`` tokens.

    ``fit_chars`` is the length of the longest prefix within the budget, and ``fit_tokens`` is its token count. If
    ``keep_prefixes`` is set, ``prefix_tokens`` holds the count after each character. Persist it for later queries
    with ``tokens_in_prefix`` and ``longest_prefix_within``, which need neither the text nor the model.

    BOS and EOS tokens are not counted, and a null or empty text has 0 tokens. Rows are processed independently,
    regardless of id. Other columns are ignored.
    """
    schema = "n_tokens long, fit_chars long, fit_tokens long" + (
        ", prefix_tokens array<int>" if keep_prefixes else ""
    )
    texts_df = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_texts(
        texts_df,
        partial(_count_batch, model_path, budget, keep_prefixes),
        schema,
        _SLICE_BYTES,
    )


def tokens_in_prefix(prefix_tokens: Column, chars: Column) -> Column:
    """Return the token count of the first ``chars`` characters, or of the whole text if it is shorter."""
    return F.coalesce(
        F.get(prefix_tokens, F.least(chars, F.size(prefix_tokens)).cast("int") - 1),
        F.lit(0),
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens. Prefix counts are not monotonic."""
    lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.coalesce(F.array_max(lengths), F.lit(0))


class PrefixCounter:
    """Count tokens per prefix by dynamic programming, caching which adjacent piece pairs the model allows."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.is_bpe:
            raise ValueError("prefix counts need a BPE model")
        self._vocabulary = vocabulary
        self._nothing = vocabulary.processor.unk_id()
        self._barrier_ids = vocabulary.processor.encode(_SENTINEL_CHAR)
        self._memo = np.full(1 << _CACHE_BITS, -1, np.int64)

    def prefix_counts(self, strings: pa.Array) -> Ragged:
        """Return the token count of every non-empty character prefix of each string."""
        text_bytes, words = self._vocabulary.cut(
            pc.replace_substring(strings, SPACE_MARKER, " ")
        )
        counts_in_word = self._counts_in_words(
            self._vocabulary.lattice(words.distinct)
        ).take(words.codes)
        word_offsets = lengths_to_offsets(
            counts_in_word.values[counts_in_word.offsets[1:] - 1]
        )
        text_offsets = np.repeat(
            word_offsets[words.per_text[:-1]], np.diff(words.per_text)
        )
        counts = counts_in_word.values + np.repeat(
            (word_offsets[:-1] - text_offsets).astype(np.int32), counts_in_word.lengths
        )

        is_char_end = np.roll(is_utf8_char_start(text_bytes.values), -1)
        is_char_end[text_bytes.offsets[:-1][text_bytes.lengths > 0]] = False
        char_ends = np.flatnonzero(is_char_end)
        return Ragged(counts[char_ends], np.searchsorted(char_ends, text_bytes.offsets))

    def _counts_in_words(self, lattice: Lattice) -> Ragged:
        counts = np.zeros(len(lattice.first_edge), np.int32)
        last_piece = np.full(len(counts), self._nothing, np.int64)
        for edges in lattice.layers():
            sources = lattice.source[edges]
            pieces = lattice.piece[edges]
            valid_indices = np.flatnonzero(
                self._may_follow(last_piece[sources], pieces)
            )
            targets = lattice.target[edges][valid_indices]
            counts[targets], last_piece[targets] = (
                counts[sources[valid_indices]] + 1,
                pieces[valid_indices],
            )
        return Ragged(counts[lattice.node_at.values], lattice.node_at.offsets)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check piece pairs using a direct-mapped cache. Each slot holds its latest pair, with the result in bit 0."""
        pair_keys = left * len(self._vocabulary.scores) + right
        slots = (
            pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            uncached_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            results = [
                self._ask(*divmod(key, len(self._vocabulary.scores)))
                for key in uncached_keys.tolist()
            ]
            self._memo[slots[misses]] = entries[misses] = (
                uncached_keys << 1 | results
            )[inverse]
        return (entries & 1).astype(bool)

    def _ask(self, left: int, right: int) -> bool:
        piece_strings = self._vocabulary.strings
        expected_ids = [piece for piece in (left, right) if piece_strings[piece]]
        encoded_ids = self._vocabulary.processor.encode(
            _SENTINEL_CHAR + piece_strings[left] + piece_strings[right]
        )
        return encoded_ids == self._barrier_ids + expected_ids


@cache
def _get_cached_counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(load_vocabulary(model_path))


def _count_batch(
    model_path: str, budget: int, keep_prefixes: bool, batch: pa.RecordBatch
) -> list:
    prefix_counts = _get_cached_counter(model_path).prefix_counts(batch["text"])
    results = np.zeros((3, batch.num_rows), np.int64)
    for row_index, row_counts in enumerate(prefix_counts.rows()):
        counts = np.append(0, row_counts)
        fit_chars = np.flatnonzero(counts <= budget).max(initial=0)
        results[:, row_index] = counts[-1], fit_chars, counts[fit_chars]
    return [*results, prefix_counts.to_lists()] if keep_prefixes else list(results)
