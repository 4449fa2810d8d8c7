"""Tests for unigram scores against brute-force counts, and for the context-mixing model on held-out texts."""

import bz2
import lzma
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df
from tracemill.llm.context_mixing import (
    Lookup,
    Mixer,
    MixingModel,
    _build_mixer_examples,
    fit_mixing_model,
)
from tracemill.llm.corpus import texts
from tracemill.llm.queries import document_scores
from tracemill.llm.scoring import score_documents
from tracemill.llm.unigram import tokenize

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def brute_force_scores(documents, is_held_out):
    rows = [
        (doc_id, is_held_out(doc_id), [*(text or "").encode().lower().split(), None])
        for doc_id, text in documents
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in rows:
        score = sum(
            log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.fixture(scope="module")
def model(spark, given_documents):
    return fit_mixing_model(texts(create_documents_df(spark, given_documents[:400])))


def bits_per_byte(model, strings):
    byte_counts, bits = model.score(tokenize(pa.array(strings)))
    return bits.sum() / byte_counts.sum()


def test_unigram_scores_match_brute_force_and_mixing_model_is_competitive(
    spark, corpus, given_documents
):
    scores_df = document_scores(spark, corpus)
    expected = brute_force_scores(
        given_documents, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert_rows_equal(scores_df.select(BASE_COLUMNS), list(expected))
    # The unigram model has no per-byte cost for out-of-vocabulary words, so it is hard to beat on a small corpus.
    mixing_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 1.15 * base_score < mixing_score < 0


def test_edge_case_scores_are_independent_of_partitioning_and_lookup_strategy(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    is_held_out = F.col("doc_id") % 3 == 0
    expected = list(
        brute_force_scores(
            EDGE_CASE_DOCUMENTS, lambda doc_id: doc_id is None or doc_id % 3 == 0
        )
    )
    broadcast_df = score_documents(docs, is_held_out)
    joined_df = score_documents(docs.repartition(2), is_held_out, common_tokens=2)
    assert_rows_equal(broadcast_df.select(BASE_COLUMNS), expected)
    assert_rows_equal(joined_df, [tuple(row) for row in broadcast_df.collect()])
    assert all(-np.inf < row.score < 0 for row in broadcast_df.collect())


def test_scores_match_whether_contexts_and_windows_are_broadcast_or_joined(
    spark, given_documents
):
    docs = create_documents_df(spark, given_documents[:20])
    is_held_out = F.col("doc_id") % 3 == 0
    joined_df = score_documents(docs, is_held_out, common_windows=0, common_slots=100)
    assert_rows_equal(
        joined_df, [tuple(row) for row in score_documents(docs, is_held_out).collect()]
    )


def test_unseen_contexts_do_not_collide_with_trained_contexts(model):
    # Bytes 0xF8 and above never occur in UTF-8, so none of these contexts appear in the training data.
    rng = random.Random(0)
    unseen_windows = [
        bytes([*rng.choices(range(0xF8, 0x100), k=5), rng.randrange(256)])
        for _ in range(2000)
    ]
    windows = np.array(
        [int.from_bytes(window, "big") for window in unseen_windows], np.uint64
    )
    equal_weight_model = MixingModel(
        model.contexts, model.table, Mixer(len(model.mixer.weights))
    )
    assert equal_weight_model.bits(windows) == pytest.approx(8)


def test_lookup_handles_hash_collisions():
    keys = np.append(0, np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 400_000))
    stored_keys, missing_keys = keys[1::2], keys[::2]
    lookup = Lookup.of(stored_keys, stored_keys, np.ones(len(stored_keys)))
    assert (
        np.array_equal(lookup.values[lookup.find(stored_keys)], stored_keys)
        and (lookup.find(missing_keys) == -1).all()
    )


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" the ", b"ation", b"\t\t\t\t\t", b"\xff\x00zq#"):
        windows = np.array(
            [int.from_bytes(context + bytes([byte]), "big") for byte in range(256)],
            np.uint64,
        )
        assert np.exp2(-model.bits(windows)).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_bits_per_byte_beats_compressors_and_shuffled_text(
    model, given_documents
):
    held_out_texts = sorted(
        {text for _, text in given_documents[400:500]}
        - {text for _, text in given_documents[:400]}
    )
    held_out_bytes = " ".join(held_out_texts).encode().lower()
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in held_out_texts
    ]
    assert bits_per_byte(model, held_out_texts) < 8 * min(
        len(codec.compress(held_out_bytes)) for codec in (zlib, bz2, lzma)
    ) / len(held_out_bytes)
    assert bits_per_byte(model, shuffled_texts) > 2 * bits_per_byte(
        model, held_out_texts
    )


def test_learned_weights_outperform_equal_weights(model, given_documents):
    held_out_texts = [text for _, text in given_documents[400:500]]
    equal_weight_model = MixingModel(
        model.contexts, model.table, Mixer(len(model.mixer.weights))
    )
    assert bits_per_byte(model, held_out_texts) < 0.97 * bits_per_byte(
        equal_weight_model, held_out_texts
    )


def test_mixer_shards_cover_every_training_byte(model, given_documents):
    windows = model.contexts.windows(
        tokenize(pa.array([text for _, text in given_documents[:400]]))
    )
    total_count, num_shards = (
        _build_mixer_examples(model.table, 50_000)
        .agg(F.sum("times"), F.count_distinct("shard"))
        .first()
    )
    assert (
        total_count == pytest.approx(len(windows.values), abs=0.01) and num_shards > 1
    )


def test_mixer_learns_from_bytes_that_occur_only_once(spark, given_documents):
    # Synthetic text of control characters, chosen so that no two share correction map cells for their last bit.
    rare_bytes = [0, 2, 4, 6, *range(14, 32, 2)]
    fitted_model = fit_mixing_model(
        texts(
            create_documents_df(
                spark, [*given_documents[:400], (-1, bytes(rare_bytes).decode())]
            )
        )
    )
    corrections_by_bit_prefix = fitted_model.mixer.corrections.reshape(256, -1)
    assert all(
        corrections_by_bit_prefix[(256 + byte) >> 1].any() for byte in rare_bytes
    )


def test_contexts_span_word_boundaries(spark):
    fitted_model = fit_mixing_model(
        texts(create_documents_df(spark, [(0, "to be or no " * 500)]))
    )
    assert 3 * bits_per_byte(fitted_model, ["to be or no " * 9]) < bits_per_byte(
        fitted_model, ["no or be to " * 9]
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_documents(
        create_documents_df(spark, [(1, "ab  C"), (2, None)]), F.lit(True)
    )
    assert_rows_equal(
        scores_df.select("n_tokens", "n_known", "base_score", "n_bytes"),
        [(3, 0, 0.0, 6), (1, 0, 0.0, 1)],
    )
    assert [row.bits_per_byte for row in scores_df.collect()] == pytest.approx([8, 8])


def test_empty_input_returns_no_scores(spark):
    assert_rows_equal(score_documents(create_documents_df(spark, []), F.lit(False)), [])
