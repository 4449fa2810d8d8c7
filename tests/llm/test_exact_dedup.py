"""Tests for exact deduplication, checked against grouping by the full text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.documents import LONG_TEXT, EDGE_CASE_DOCUMENTS, create_documents_df
from tracemill.jobs import load_reference_sql
from tracemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tracemill.llm.queries import exact_duplicate_groups

# Adds synthetic texts that share a length and prefix, or differ only in the case of a non-ASCII letter.
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (60, LONG_TEXT.upper()),
    (61, LONG_TEXT[:-1] + "?"),
    (62, "É"),
    (63, "é"),
]


def brute_force_duplicate_groups(documents):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[(text or "").encode().lower()].append((doc_id, text))
    return list(groups.values())


def test_corpus_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        exact_duplicate_groups(spark, corpus),
        load_reference_sql(exact_duplicate_groups),
        corpus,
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"prefix_chars": 1, "filter_words": 1}],
    ids=["default", "crowded_filter"],
)
def test_edge_cases_match_brute_force(spark, options):
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in brute_force_duplicate_groups(DOCUMENTS)
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, DOCUMENTS), **options),
        expected,
    )


def refuse_loners(text):
    return F.when(text.contains("loner"), F.raise_error("read too far")).otherwise(text)


def test_skips_normalisation_for_text_with_unique_length(spark):
    result_df = find_exact_duplicates(
        create_documents_df(spark, enumerate(["copy one", "copy one", "loner"])),
        refuse_loners,
    )
    assert_rows_equal(result_df.select("doc_id", "keep_id"), [(0, 1), (1, 1), (2, 2)])


def test_skips_full_normalisation_for_text_with_unique_length_or_prefix(spark):
    documents = enumerate(
        ["copy one", "copy one", "copy two", "copy of a loner", "an loner"]
    )
    result_df = find_exact_duplicates(
        create_documents_df(spark, documents), refuse_loners, prefix_chars=4
    )
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id", "keep_id"), [(0, 1)]
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(spark, DOCUMENTS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "_key"),
        [(*group[0], "extra") for group in brute_force_duplicate_groups(DOCUMENTS)],
    )


def test_empty_input_returns_no_duplicates(spark):
    assert_rows_equal(find_exact_duplicates(create_documents_df(spark, [])), [])
