"""Tests that sampled segmentations follow the expected distribution, are deterministic per key and are lossless."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df
from tracemill.llm.lattice import load_vocabulary
from tracemill.llm.piece_sampling import (
    decode_pieces,
    compute_log_probabilities,
    sample,
    sample_pieces,
)
from tracemill.llm.queries import sampled_segmentations


def all_segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in all_segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1, 1000])
@pytest.mark.parametrize("text", ["therein", "été an"])
def test_samples_follow_distribution_over_all_segmentations(piece_model, text, alpha):
    vocabulary = load_vocabulary(piece_model)
    num_samples = 40_000
    segmentations = list(
        all_segmentations(
            f" {text}", {piece: i for i, piece in enumerate(vocabulary.strings)}
        )
    )
    log_weights = np.array(
        [
            alpha * compute_log_probabilities(vocabulary)[list(ids)].sum()
            for ids in segmentations
        ]
    )
    expected_counts = num_samples * np.exp(
        log_weights - np.logaddexp.reduce(log_weights)
    )

    samples = sample(
        vocabulary,
        pa.array([text] * num_samples),
        np.arange(num_samples, dtype=np.uint64),
        alpha,
    )
    observed_counts = Counter(tuple(row.tolist()) for row in samples.rows())
    assert set(observed_counts) <= set(segmentations)
    assert (
        abs([observed_counts[ids] for ids in segmentations] - expected_counts)
        <= 4.5 * np.sqrt(expected_counts) + 2
    ).all()


def test_corpus_round_trips_through_sentencepiece_decoder(
    spark, corpus, given_documents, piece_model
):
    rows = sampled_segmentations(spark, corpus).collect()
    processor = load_vocabulary(piece_model).processor
    assert {row.doc_id: processor.decode(row.ids) for row in rows} == dict(
        given_documents
    )
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in rows)


def test_edge_cases_round_trip_exactly(spark, piece_model):
    encoded_df = sample_pieces(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), piece_model
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_rows_equal(decode_pieces(encoded_df, piece_model), expected)
    processor = load_vocabulary(piece_model).processor
    assert Counter(
        (doc_id, processor.decode(ids)) for doc_id, ids in encoded_df.collect()
    ) == Counter(expected)


def test_sample_depends_only_on_seed_doc_id_and_text(
    spark, piece_model, given_documents
):
    def collect_samples(documents, seed=0):
        return dict(
            sample_pieces(
                create_documents_df(spark, documents), piece_model, seed=seed
            ).collect()
        )

    repetitive_docs = [(doc_id, "understanding " * 50) for doc_id in (-1, -2)]
    isolated_samples = collect_samples(repetitive_docs)
    mixed_samples = collect_samples(given_documents[:40] + repetitive_docs[::-1])
    assert isolated_samples == {
        doc_id: mixed_samples[doc_id] for doc_id in isolated_samples
    }
    assert (
        isolated_samples[-2]
        != isolated_samples[-1]
        != collect_samples(repetitive_docs, seed=1)[-1]
    )
    assert len(set(isolated_samples[-1])) > 15


def test_decode_skips_invalid_and_control_ids_and_replaces_incomplete_utf8(
    spark, piece_model
):
    vocabulary = load_vocabulary(piece_model)
    word_ids = vocabulary.processor.encode("word")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [(1, None), (2, [1, None, -5, 10**6, *word_ids, 2]), (3, [lead_byte_id])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), piece_model
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, "word"), (3, "�")])


def test_empty_input_returns_no_samples(spark, piece_model):
    assert_rows_equal(
        decode_pieces(
            sample_pieces(create_documents_df(spark, []), piece_model), piece_model
        ),
        [],
    )
