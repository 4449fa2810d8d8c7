"""SentencePiece vocabulary loading and segmentation lattice construction."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tracemill.llm.batches import (
    SPACE,
    Ragged,
    Words,
    lengths_to_offsets,
    positions_within_rows,
)

SPACE_MARKER = "▁"

_PROBE_TEXT = "  ﬁ Ａ\t\U0010ffff "


class Lattice(NamedTuple):
    """Segmentation lattices for a batch of words. Each node is a word prefix; node 0 is the shared empty prefix.

    ``node_at`` maps each byte to the node ending at it. Nodes are numbered by prefix length, so that one dynamic
    programming step handles that length for all words. The incoming edges of node n are
    ``first_edge[n]:first_edge[n + 1]``, shortest first; each has a ``source`` node and a ``piece`` id.
    """

    node_at: Ragged
    first_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def layers(self) -> Iterator[slice]:
        """Yield the slice of incoming edges for each prefix length, in ascending order."""
        return (
            slice(start, end)
            for start, end in pairwise(self.first_edge[self.first_node].tolist())
            if start < end
        )


class Vocabulary:
    """SentencePiece vocabulary stored as byte sequences and indexed by a trie.

    The model must be lossless: it must skip normalisation, preserve whitespace, prepend a space to each text, and
    use byte fallback for out-of-vocabulary characters.
    """

    def __init__(self, model_path: str):
        self.processor = model = SentencePieceProcessor(model_file=model_path)
        if model.decode(
            model.encode(_PROBE_TEXT)
        ) != _PROBE_TEXT or not model.normalize("a").startswith(SPACE_MARKER):
            raise ValueError(
                f"{model_path} is not a lossless model with byte fallback and a leading space"
            )
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.is_byte = np.isin(ids, self.byte_ids)
        self.scores = np.array([model.get_score(i) for i in ids])
        # Unigram models store log probabilities, while BPE models store negated merge ranks, which are integers.
        self.is_bpe = bool((self.scores == self.scores.round()).all())

        is_special = [
            self.is_byte[i]
            or model.is_control(i)
            or model.is_unknown(i)
            or model.is_unused(i)
            for i in ids
        ]
        self.strings = [
            "" if is_special[i] else model.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in ids
        ]
        self._is_one_character = np.array([len(string) == 1 for string in self.strings])
        piece_bytes = [string.encode() for string in self.strings]
        self._build_trie(piece_bytes)
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = Ragged.of_bytes(pa.array(piece_bytes))

    def cut(self, strings: pa.Array) -> tuple[Ragged, Words]:
        """Prepend a space to each non-empty text and split it into words at character boundaries no piece spans."""
        values, offsets = Ragged.of_bytes(strings)
        is_nonempty = np.diff(offsets) > 0
        prefixed = Ragged(
            np.insert(values, offsets[:-1][is_nonempty], SPACE),
            offsets + lengths_to_offsets(is_nonempty),
        )
        is_word_start = is_utf8_char_start(prefixed.values)
        is_word_start[1:] &= ~self._joined[
            prefixed.values[:-1].astype(np.uint16) << 8 | prefixed.values[1:]
        ]
        return prefixed, Words.cut(prefixed, is_word_start)

    def lattice(self, distinct_words: pa.Array) -> Lattice:
        words = Ragged.of_bytes(distinct_words)
        depth = positions_within_rows(words.lengths)
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        node_at = np.empty(len(depth), np.int32)
        node_at[depth_order] = np.arange(1, len(depth) + 1)
        previous_node = np.where(depth > 0, np.roll(node_at, 1), 0)

        # A node has at most one incoming edge per piece length, so a counting sort is enough to order the edges.
        in_degree = np.zeros(len(depth) + 1, np.int32)
        edge_groups = []
        for length, starts, pieces in self._matches(words, depth):
            targets = node_at[starts + (length - 1)]
            edge_groups.append(
                (targets, in_degree[targets], previous_node[starts], pieces)
            )
            in_degree[targets] += 1
        first_edge = lengths_to_offsets(in_degree)
        source, piece = np.empty((2, first_edge[-1]), np.int32)
        for targets, edge_ranks, sources, pieces in edge_groups:
            edges = first_edge[targets] + edge_ranks
            source[edges], piece[edges] = sources, pieces
        target = np.repeat(np.arange(len(in_degree), dtype=np.int32), in_degree)
        first_node = lengths_to_offsets(np.bincount(depth)) + 1
        return Lattice(
            Ragged(node_at, words.offsets),
            first_node,
            first_edge,
            source,
            target,
            piece,
        )

    def _matches(
        self, words: Ragged, depth: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the trie from all characters at once, yielding each match length with its starts and piece ids."""
        is_char_start = is_utf8_char_start(words.values) | (depth == 0)
        continues_word = np.append(depth > 0, False)
        has_char_piece = np.zeros(len(depth), bool)
        starts = np.flatnonzero(is_char_start)
        states = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            states = self._steps[self._step_row[states] + words.values[starts + length]]
            length += 1
            pieces = self._piece_of_state[states]
            matched = np.flatnonzero(pieces >= 0)
            yield length, starts[matched], pieces[matched]
            has_char_piece[starts[matched[self._is_one_character[pieces[matched]]]]] = (
                True
            )
            active = np.flatnonzero((states > 0) & continues_word[starts + length])
            starts, states = starts[active], states[active]
        fallback_positions = np.flatnonzero(
            ~has_char_piece[is_char_start][np.cumsum(is_char_start) - 1]
        )
        yield 1, fallback_positions, self.byte_ids[words.values[fallback_positions]]

    def _build_trie(self, piece_bytes: list[bytes]) -> None:
        """Build the transition table. State 0 is the root; a transition to it means no match. Leaves share one row."""
        prefixes = sorted(
            {piece[:end] for piece in piece_bytes for end in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        parents, rows = np.unique(
            [state_by_prefix[prefix[:-1]] for prefix in prefixes[1:]],
            return_inverse=True,
        )
        self._step_row = np.full(len(prefixes), 256 * len(parents), np.int32)
        self._step_row[parents] = 256 * np.arange(len(parents))
        self._steps = np.zeros(
            256 * (len(parents) + 1), np.min_scalar_type(len(prefixes))
        )
        self._steps[256 * rows + [prefix[-1] for prefix in prefixes[1:]]] = np.arange(
            1, len(prefixes)
        )
        self._piece_of_state = np.full(len(prefixes), -1, np.int32)
        self._piece_of_state[[state_by_prefix[piece] for piece in piece_bytes]] = (
            np.arange(len(piece_bytes))
        )
        self._piece_of_state[0] = -1
        self._joined = np.zeros(1 << 16, bool)
        self._joined[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True


@cache
def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the model's vocabulary, cached per process."""
    return Vocabulary(model_path)


def is_utf8_char_start(utf8_bytes: np.ndarray) -> np.ndarray:
    return utf8_bytes & 0xC0 != 0x80
