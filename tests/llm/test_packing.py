"""Tests that packing places every token exactly once with little padding, and that the LP solution is optimal."""

import random
from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df
from tracemill.llm.corpus import resolve_tokenizer_path
from tracemill.llm.cutting_stock import solve_lp_relaxation, solve_cutting_stock
from tracemill.llm.packing import assemble_sequences, pack_documents, plan_pieces
from tracemill.llm.queries import PACKING_TOKENIZER, packed_pieces


def encode_with_reference_tokenizer(documents):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in documents
    ]


def assert_contiguous_and_get_lengths(pieces, group_col, offset_col):
    """Assert that each group's pieces start at 0 with no gaps or overlaps, and return the total length per group."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def compute_padding_ratio(pieces, capacity):
    sequence_lengths = assert_contiguous_and_get_lengths(
        pieces, "sequence_id", "offset"
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_corpus_is_covered_exactly_with_low_padding_and_few_splits(
    spark, corpus, given_documents
):
    pieces = packed_pieces(spark, corpus).collect()
    ids_by_doc = dict(encode_with_reference_tokenizer(given_documents))
    assert assert_contiguous_and_get_lengths(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            crc32(token_ids[piece.start :][: piece.length]),
        )
    assert compute_padding_ratio(pieces, 2048) < 0.01
    assert len(pieces) < 1.02 * sum(
        -(-len(token_ids) // 2048) for token_ids in ids_by_doc.values()
    )


def test_edge_cases_round_trip_through_assembled_sequences(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        sequence_tokens=50,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 7, sequence_tokens=50).collect()
    }

    actual = Counter()
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        ids = np.frombuffer(sequence.ids, "<u4")[piece.offset :][
            : piece.length
        ].tolist()
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in encode_with_reference_tokenizer(EDGE_CASE_DOCUMENTS)
        for indexed_token in enumerate(ids)
    )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(length, 0, 5, length, bytes(4 * length)) for length in (3, 4)]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(pieces_df, 7, sequence_tokens=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [0, 0, 0, 7, 7, 7],
        [0, 0, 0, 0],
    ]


@pytest.mark.parametrize(
    "lengths, capacity, most_padding, cuts",
    [
        ([1024, 512, 512, 1600, 448, 4096] * 100, 2048, 0, 100),
        ([1100] * 500, 2048, 0.002, 268),
        ([1] * 700 + [1000, 1001, 3] * 100, 1001, 0.005, None),
    ],
    ids=["perfect_fit", "no_two_fit", "tiny_and_just_short"],
)
def test_padding_stays_low_across_length_distributions(
    spark, lengths, capacity, most_padding, cuts
):
    table = pa.table(
        {"doc_id": [7] * len(lengths), "n_tokens": lengths, "row": range(len(lengths))}
    )
    pieces = plan_pieces(
        spark.createDataFrame(table), capacity, max_padding=0.001
    ).collect()
    assert assert_contiguous_and_get_lengths(pieces, "row", "start") == dict(
        enumerate(lengths)
    )
    assert compute_padding_ratio(pieces, capacity) <= most_padding
    assert cuts in (None, len(pieces) - len(lengths))


@pytest.mark.parametrize("seed", range(20))
def test_lp_relaxation_is_optimal_over_all_feasible_patterns(seed):
    rng = random.Random(seed)
    sizes = np.array(sorted(rng.sample(range(3, 31), 4)))
    demand = np.array([rng.choice([1, 7, 500, 10**10]) for _ in sizes])
    patterns, bins = solve_lp_relaxation(sizes, demand, 30)

    assert (
        bins @ patterns == pytest.approx(demand, abs=1e-4)
        and (patterns @ sizes <= 30).all()
    )
    feasible_patterns = np.array(
        [
            counts
            for counts in product(*(range(30 // size + 1) for size in sizes))
            if counts @ sizes <= 30
        ]
    )
    max_dual_value = (feasible_patterns @ np.linalg.solve(patterns, np.ones(4))).max()
    assert max(bins.sum() / max_dual_value, demand @ sizes / 30) >= bins.sum() / (
        1 + 1e-4
    )

    cuts = solve_cutting_stock(sizes, demand, 30)
    assert (sum(cut.pattern * cut.bins for cut in cuts) == demand).all()
    assert sum(cut.bins for cut in cuts) <= bins.sum() + len(sizes)


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ),
        [],
    )
