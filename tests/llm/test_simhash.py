"""Test SimHash fingerprints and connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.comparison import assert_rows_equal
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df
from tracemill.llm.gray_index import build_bucket_masks, find_spanning_edges
from tracemill.llm.queries import near_duplicate_components
from tracemill.llm.simhash import find_near_duplicates


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        (2 * column.count("1") > len(hash_bits)) << 63 - position
        for position, column in enumerate(zip(*hash_bits))
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(values, edges):
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_near_duplicates(documents):
    fingerprints = [fingerprint(text) for _, text in documents]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    for (doc_id, _), simhash in zip(documents, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(documents, fingerprints)
            if value in components[simhash]
        ]
        yield doc_id, simhash, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def test_corpus_components_match_brute_force(spark, corpus, given_documents):
    expected = [
        (doc_id, f"{simhash:016x}", min_id, size, doc_id == min_id)
        for doc_id, simhash, min_id, size in brute_force_near_duplicates(
            given_documents
        )
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_rows_equal(near_duplicate_components(spark, corpus), expected)


def test_edge_cases_match_brute_force_and_keep_one_row_per_component(spark):
    result_df = find_near_duplicates(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    expected = [
        (doc_id, to_signed_int64(simhash), min_id, size)
        for doc_id, simhash, min_id, size in brute_force_near_duplicates(
            EDGE_CASE_DOCUMENTS
        )
    ]
    assert_rows_equal(result_df.drop("kept"), expected)
    kept_row_counts = Counter(
        map(tuple, result_df.filter("kept").drop("kept").collect())
    )
    assert kept_row_counts == Counter({row for row in expected if row[0] == row[2]})


@pytest.mark.parametrize(
    "distance, segment_size", [(4, 4096), (4, 7), (1, 50), (9, 50)]
)
def test_spanning_edges_connect_clusters_and_chains_with_bounded_edge_count(
    spark, distance, segment_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [
        flip_random_bits(centre, rng.randrange(distance + 3))
        for centre in (0, 2**64 - 1, 2**63)
        for _ in range(250)
    ]
    for _ in range(500):
        values.append(
            flip_random_bits(values[-1], rng.choice([distance, distance, distance + 1]))
        )
    values = [to_signed_int64(value) for value in values]

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges = find_spanning_edges(fingerprints_df, distance, segment_size).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, distance)
    )
    assert segment_size < 4096 or len(edges) < 5 * len(values)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**10, 10**13])
def test_bucket_masks_tolerate_any_four_bit_difference(fingerprints):
    masks = build_bucket_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert len(masks) <= 70


def test_empty_input_has_no_components(spark):
    assert_rows_equal(find_near_duplicates(create_documents_df(spark, [])), [])
