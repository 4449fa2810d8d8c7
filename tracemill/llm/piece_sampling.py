"""Sample SentencePiece segmentations for subword regularisation (Kudo, 2018) and decode them losslessly."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.batches import (
    SPACE,
    BatchIterator,
    Ragged,
    Words,
    map_batches,
    map_texts,
    splitmix64,
)
from tracemill.llm.corpus import texts
from tracemill.llm.lattice import Lattice, Vocabulary, load_vocabulary

ALPHA = 0.2

_SLICE_BYTES = 2 << 20


def sample_pieces(
    docs_df: DataFrame,
    model_path: str,
    alpha: float = ALPHA,
    seed: int = 0,
    with_decoded: bool = False,
    tag: Column | None = None,
) -> DataFrame:
    """Sample one segmentation of each full text and return ``doc_id`` and its piece ``ids``.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 samples uniformly, and a large
    value selects the most probable one. Forward filtering sums over the lattice once per distinct word in a batch;
    backward sampling then draws pieces from the end of each occurrence. Each draw hashes ``seed``, the row's id and
    the position in its text, so results do not depend on retries, partitioning or other rows. ``with_decoded`` adds
    a ``decoded`` column containing the text decoded from the ids.

    A null or empty text has no pieces. Rows with the same id, including null, use the same random numbers, so
    duplicate rows get identical results. Extra columns are ignored, except for ``tag``.
    """
    keyed_df = texts(docs_df, tag).withColumn(
        "row_key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    sampled_df = map_texts(
        keyed_df,
        partial(_sample_batch, model_path, alpha, with_decoded),
        output_schema,
        _SLICE_BYTES,
    )
    return sampled_df.drop("row_key")


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null, control and unknown ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            text = decode(load_vocabulary(model_path), Ragged.of_lists(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.array_compact("ids").alias("ids"),
    )
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def compute_log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Return each piece's log probability. BPE models have only ranks (their ids), so these use Zipf's law."""
    if not vocabulary.is_bpe:
        return vocabulary.scores
    weights = 1 / np.arange(1, len(vocabulary.scores) + 1)
    return np.log(weights / weights.sum())


def sample(
    vocabulary: Vocabulary, strings: pa.Array, row_keys: np.ndarray, alpha: float
) -> Ragged:
    """Sample piece ids for each string. Each result depends only on the string and its unsigned 64-bit key."""
    prefixed, words = vocabulary.cut(strings)
    lattice = vocabulary.lattice(words.distinct)
    edge_probs = _filter_forward(lattice, alpha * compute_log_probabilities(vocabulary))
    # Subtract the row offset, so that adding a byte's batch position gives the row's key plus its position in the text.
    word_keys = np.repeat(
        splitmix64(row_keys) - prefixed.offsets[:-1].view(np.uint64),
        np.diff(words.per_text),
    )
    piece_ending_at = _sample_backward(
        lattice, edge_probs, words, word_keys, vocabulary.spellings.lengths
    )
    end_positions = np.flatnonzero(piece_ending_at >= 0)
    return Ragged(
        piece_ending_at[end_positions], np.searchsorted(end_positions, prefixed.offsets)
    )


def decode(vocabulary: Vocabulary, ids: Ragged) -> pa.Array:
    is_valid_id = (ids.values >= 0) & (ids.values < len(vocabulary.scores))
    piece_bytes = vocabulary.spellings.take(
        np.where(is_valid_id, ids.values, vocabulary.processor.unk_id())
    )
    rows = Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]).rows()
    return pa.array(
        [
            row.tobytes().removeprefix(bytes([SPACE])).decode(errors="replace")
            for row in rows
        ],
        pa.string(),
    )


def _sample_batch(
    model_path: str, alpha: float, with_decoded: bool, batch: pa.RecordBatch
) -> list[pa.Array]:
    vocabulary = load_vocabulary(model_path)
    ids = sample(
        vocabulary, batch["text"], batch["row_key"].to_numpy().view(np.uint64), alpha
    )
    return (
        [ids.to_lists(), decode(vocabulary, ids)] if with_decoded else [ids.to_lists()]
    )


def _filter_forward(lattice: Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Return, for each edge, the probability that a segmentation of its target prefix ends with that edge."""
    node_log_weights = np.full(len(lattice.first_edge), -np.inf)
    node_log_weights[0] = 0
    edge_log_weights = log_weights[lattice.piece]
    for edges in lattice.layers():
        edge_log_weights[edges] += node_log_weights[lattice.source[edges]]
        np.logaddexp.at(
            node_log_weights, lattice.target[edges], edge_log_weights[edges]
        )
    return np.exp(edge_log_weights - node_log_weights[lattice.target])


def _sample_backward(
    lattice: Lattice,
    edge_probs: np.ndarray,
    words: Words,
    word_keys: np.ndarray,
    piece_lengths: np.ndarray,
) -> np.ndarray:
    """Return the sampled piece ending at each byte of the batch, or -1. Each step samples one piece per active word."""
    word_lengths = lattice.node_at.lengths[words.codes]
    piece_ending_at = np.full(word_lengths.sum(), -1, np.int32)
    end_positions = words.starts + word_lengths - 1
    nodes = lattice.node_at.values[lattice.node_at.offsets[1:] - 1][words.codes]
    while len(nodes):
        edges = lattice.first_edge[nodes]
        last_edges = lattice.first_edge[nodes + 1] - 1
        residuals = (
            splitmix64(word_keys + end_positions.view(np.uint64)) / 2.0**64
            - edge_probs[edges]
        )
        pending = np.flatnonzero((residuals >= 0) & (edges < last_edges))
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            residuals[pending] = next_residuals = (
                residuals[pending] - edge_probs[next_edges]
            )
            pending = pending[
                (next_residuals >= 0) & (next_edges < last_edges[pending])
            ]
        piece_ending_at[end_positions] = pieces = lattice.piece[edges]
        nodes = lattice.source[edges]
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        word_keys = word_keys[active]
        end_positions = (end_positions - piece_lengths[pieces])[active]
    return piece_ending_at
