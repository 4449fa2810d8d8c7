"""Encode text as token ids using a ``tokenizers`` file, with a per-word cache to avoid repeated tokenization."""

import os
import re
from array import array
from functools import cache, partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tracemill.llm.batches import (
    SPACE,
    Ragged,
    Words,
    map_texts,
    lengths_to_offsets,
    release_freed_memory,
)
from tracemill.llm.corpus import texts

ID_TYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 56 << 20

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 256
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_LINE_BREAK = ord("\n")
_PLAIN_WORD_PATTERN = r"^ \pL+$"
_PROBE_TEXT = "One of the  words\n\n isn't  12 345 ,\t É a\u00a0 b \u0301c.\nNew York, e.g.\n\nexample.com,x "


class _GrowableStringArray:
    """Append-only array of byte strings whose first entry is empty.

    It grows in place, whereas appending to an Arrow array would require a full copy.
    """

    def __init__(self):
        self._offsets = array("q", [0, 0])
        self._bytes = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._bytes) + self._offsets.itemsize * len(self)

    def extend(self, strings: pa.Array) -> None:
        values, offsets = Ragged.of_bytes(strings)
        self._offsets.frombytes((offsets[1:] + len(self._bytes)).tobytes())
        self._bytes += values.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    A tokenizer splits text into words before applying merges, so a text's ids are the concatenation of its words' ids.
    These are cached per word, and the cache is cleared when it exceeds about ``cache_bytes``. The encoder uses the
    finest set of split rules that leaves the ids of a probe text unchanged, and falls back to encoding whole texts.
    Texts containing an added token are never split: the library extracts those first, which affects adjacent words.
    """

    def __init__(self, path: str, cache_bytes: int = WORD_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = cache_bytes
        self._forget()
        self._end_mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_edge = _flag_word_boundary_tokens(self._tokenizer, self._end_mark)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Added tokens that are matched after normalisation cannot be detected in the raw text.
        has_normalized_tokens = self._tokenizer.normalizer is not None and any(
            token.normalized for token in added_tokens
        )
        self._rules = (
            []
            if has_normalized_tokens
            else [_find_space_splits, _find_punctuation_splits, _find_line_break_splits]
        )
        # Leave the pattern empty for now: the probe text must be split even if it contains an added token.
        self._added_pattern = ""
        while self._rules and not np.array_equal(
            self.encode(pa.array([_PROBE_TEXT])).values, self._encode_whole(_PROBE_TEXT)
        ):
            self._rules.pop()
            self._forget()
        self._added_pattern = "|".join(
            re.escape(token.content) for token in added_tokens
        )

    def encode(self, strings: pa.Array) -> Ragged:
        data = Ragged.of_bytes(strings)
        is_word_start = np.zeros(len(data.values), bool)
        for rule in self._rules:
            is_word_start[rule(data)] = True
        if self._added_pattern:
            for row in np.flatnonzero(
                pc.match_substring_regex(strings, self._added_pattern)
            ):
                is_word_start[data.offsets[row] : data.offsets[row + 1]] = False
        words = Words.cut(data, is_word_start)
        cache_indices = self._remember(words.distinct)
        encoded = Ragged.of_bytes(self._ids.take(cache_indices).take(words.codes))
        return Ragged(
            encoded.values.view(ID_TYPE),
            encoded.offsets[words.per_text] // ID_TYPE.itemsize,
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses.

        Words are looked up by hash and then compared by value, so a collision only costs an extra tokenizer call.
        """
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            self._forget()
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        hash_order = np.argsort(hashes)
        slots = np.empty(len(words), np.intp)
        slots[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices = self._places[slots]
        misses = hash_order[
            np.asarray(pc.not_equal(self._words.take(cache_indices), words))[hash_order]
        ]

        can_join = self._can_join(words.take(misses))
        for group, encode_fn in (
            (misses[can_join], self._encode_joined),
            (misses[~can_join], self._encode_apart),
        ):
            cache_indices[group] = len(self._words) + np.arange(len(group))
            self._words.extend(new_words := words.take(group))
            for start in range(0, len(new_words), _WORDS_PER_CALL):
                self._ids.extend(encode_fn(new_words.slice(start, _WORDS_PER_CALL)))
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return cache_indices

    def _can_join(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the plain words (a space followed by letters) that can be concatenated for encoding.

        The mask is all false unless the tokenizer splits before such words and marks word boundaries.
        """
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        return (
            np.asarray(is_plain)
            & (_find_space_splits in self._rules)
            & self._is_edge.any()
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one concatenated string, which is much faster, then split the ids by word.

        Every word has at least one boundary token, so if the counts match, each has exactly one.
        """
        ids = self._encode_whole(Ragged.of_bytes(words).values.tobytes().decode())
        boundaries = np.flatnonzero(self._is_edge[ids])
        if len(boundaries) != len(words):
            return self._encode_apart(words)
        return Ragged(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._end_mark
                else np.append(boundaries, len(ids))
            ),
        ).to_binary()

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        )
        return Ragged(
            np.array(encoding.ids, ID_TYPE), lengths_to_offsets(token_counts)
        ).to_binary()

    def _forget(self) -> None:
        """Reset the cache to a sentinel (the empty word with the maximum hash) that keeps every lookup in bounds."""
        self._words, self._ids = _GrowableStringArray(), _GrowableStringArray()
        self._hashes, self._places = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )


def encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, packed: bool = False
) -> DataFrame:
    """Tokenize each document's full text and append ``end_id``, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Null text is treated as empty. ``ids`` is an array or, if ``packed``, a binary of little-endian uint32 values.
    """
    output_ddl = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        texts(docs),
        partial(_encode_batch, tokenizer_path, end_id, packed),
        output_ddl,
        _SLICE_BYTES,
    )


def _flag_word_boundary_tokens(
    tokenizer: Tokenizer, end_suffix: str | None
) -> np.ndarray:
    """Flag the ids of tokens that end with ``end_suffix`` or, if there is no such suffix, start with a space.

    No ids are flagged if an added token could match a plain word, since that word would have no boundary token.
    """
    tokens = (
        tokenizer.id_to_token(i) or ""
        for i in range(max(tokenizer.get_vocab().values()) + 1)
    )
    space_tokens = tuple(tokenizer.encode(" ", add_special_tokens=False).tokens)
    is_boundary = np.fromiter(
        (
            token.endswith(end_suffix) if end_suffix else token.startswith(space_tokens)
            for token in tokens
        ),
        bool,
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return is_boundary & (
        not any(token.content.strip().isalpha() for token in added_tokens)
    )


def _find_space_splits(data: Ragged) -> np.ndarray:
    return _find_whitespace_before_words(data, SPACE)


def _find_punctuation_splits(data: Ragged) -> np.ndarray:
    """Return the byte positions of commas and full stops that follow an ASCII letter."""
    positions = np.flatnonzero((data.values == ord(",")) | (data.values == ord(".")))
    return positions[_IS_LETTER[data.values[positions - 1]]]


def _find_line_break_splits(data: Ragged) -> np.ndarray:
    line_breaks = _find_whitespace_before_words(data, _LINE_BREAK)
    return np.append(line_breaks, line_breaks + 1)


def _find_whitespace_before_words(data: Ragged, whitespace_byte: int) -> np.ndarray:
    """Return the positions where ``whitespace_byte`` is followed by non-whitespace within the same text."""
    is_candidate = data.values == whitespace_byte
    is_candidate[data.offsets[data.offsets > 0] - 1] = False
    positions = np.flatnonzero(is_candidate)
    return positions[~_IS_WHITESPACE_LEAD_BYTE[data.values[positions + 1]]]


@cache
def _get_cached_encoder(path: str) -> WordEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def _encode_batch(path: str, end_id: int, packed: bool, batch: pa.RecordBatch) -> list:
    values, offsets = _get_cached_encoder(path).encode(batch["text"])
    release_freed_memory()
    token_ids = Ragged(
        np.insert(values, offsets[1:], end_id).view("<i4"),
        offsets + np.arange(len(offsets)),
    )
    return [
        token_ids.lengths,
        token_ids.to_binary().cast(pa.binary()) if packed else token_ids.to_lists(),
    ]
