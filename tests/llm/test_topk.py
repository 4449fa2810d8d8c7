"""Test top-k search against brute-force scoring of all query-candidate pairs."""

import random

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.documents import with_conflicting_columns
from tracemill.jobs import load_reference_sql
from tracemill.llm.queries import nearest_vectors
from tracemill.llm.topk import SortedListIndex, find_top_k_rows, quantise, top_k


@pytest.fixture
def vectors(spark):
    return lambda rows: with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1)
        )


def test_nearest_vectors_match_reference_sql(spark, corpus):
    assert_matches_sql(
        nearest_vectors(spark, corpus), load_reference_sql(nearest_vectors), corpus
    )


@pytest.mark.parametrize(
    "spread, k, shard_rows", [(1, 5, 7), (100, 3, 4096), (10**9, 2, 11), (3, 500, 2)]
)
def test_ties_duplicates_and_mixed_dimensions_match_brute_force_across_shards_and_blocks(
    vectors, spread, k, shard_rows
):
    rng = random.Random(spread)
    rows = [
        (i, [rng.randint(-spread, spread) for _ in range(rng.choice([0, 2, 6, 6, 6]))])
        for i in range(-9, 150)
    ]
    queries = rows[::5]
    candidates = rng.sample(rows + rows[:20], len(rows) + 20)
    result_df = top_k(
        vectors(queries + queries[:3]),
        vectors(candidates),
        k,
        shard_rows,
        block_queries=10,
    )
    assert_rows_equal(result_df, list(brute_force_top_k(queries, candidates, k)))


def test_scan_stops_early_when_no_other_candidate_can_reach_top_k():
    matrix = np.random.default_rng(0).integers(-50, 50, (4, 900)).astype(float)
    matrix[:, 17], matrix[:, 400] = [900, -900, 0, 900], [800, -800, 800, 1]
    sort_order = np.argsort(matrix, axis=1)
    index = SortedListIndex(np.take_along_axis(matrix, sort_order, axis=1), sort_order)

    _, top_rows = find_top_k_rows(
        index, np.array([[1.0, -1, 1, 1]]), np.zeros((1, 900), bool), k=2
    )
    assert top_rows.tolist() == [17, 400] and index.unread == slice(300, 600)
    assert (index.complete(top_rows) == matrix[:, top_rows].T).all()


def test_quantise_drops_invalid_embeddings_and_floors_values(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [*enumerate(invalid_embeddings), (None, [1.0]), (8, [0.1, -0.1]), (9, [])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert_rows_equal(quantise(embeddings_df, 256), [(8, [25, -26]), (9, [])])


def test_overflowing_scores_are_clamped_to_int64_range(vectors):
    result_df = top_k(
        vectors([(0, [2**62])]), vectors([(1, [4]), (2, [-4]), (3, [1])]), 3
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 2**63 - 1), (0, 2, 3, 2**62), (0, 3, 2, -(2**63))]
    )


@pytest.mark.parametrize(
    "queries, candidates",
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_inputs_or_self_matches(vectors, queries, candidates):
    assert_rows_equal(top_k(vectors(queries), vectors(candidates), 5), [])
