"""Test prefix token counts against encoding each prefix with the reference tokenizer."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.documents import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
)
from tracemill.llm.lattice import load_vocabulary
from tracemill.llm.queries import document_token_counts
from tracemill.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)


def count(model, text):
    return len(load_vocabulary(model).processor.encode(text or ""))


def test_prefix_counts_match_reference_tokenizer(piece_model, given_documents):
    vocabulary = load_vocabulary(piece_model)
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        text[:200] for _, text in given_documents[:30]
    ]
    for fragments in (vocabulary.strings, [*"aab  .=-▁é\n", "\U0010ffff"]):
        texts += [
            "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(500)
        ]

    expected = [
        [count(piece_model, text[: end + 1]) for end in range(len(text))]
        for text in texts
    ]
    assert (
        PrefixCounter(vocabulary).prefix_counts(pa.array(texts)).to_lists().to_pylist()
        == expected
    )
    assert any(counts != sorted(counts) for counts in expected)


def test_corpus_counts_and_truncation_match_reference_tokenizer(
    spark, corpus, given_documents, piece_model
):
    rows_by_id = {
        row.doc_id: row for row in document_token_counts(spark, corpus).collect()
    }
    assert len(rows_by_id) == len(given_documents) and any(
        row.over_limit for row in rows_by_id.values()
    )
    for doc_id, text in given_documents:
        row, token_count = rows_by_id[doc_id], count(piece_model, text)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            token_count,
            token_count > 4096,
        )
        assert (row.fit_chars < len(text)) == row.over_limit
        if row.over_limit:
            prefix_count, next_prefix_count = (
                count(piece_model, text[: row.fit_chars + extra_chars])
                for extra_chars in (0, 1)
            )
            assert prefix_count == row.fit_tokens <= 4096 < next_prefix_count


def test_counts_tokens_for_every_edge_case_row(spark, piece_model):
    counts_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), piece_model, budget=0
    )
    expected = [
        (doc_id, len((text or "").encode()), count(piece_model, text), 0, 0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(counts_df, expected)


def test_stored_prefix_counts_support_other_budgets_without_retokenizing(
    spark, piece_model
):
    texts = ["An understanding of internationalisation 🙂", ""]
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(texts)),
        piece_model,
        budget=1,
        keep_prefixes=True,
    )
    lookups_df = counts_df.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(50))))
    lookup_columns = [
        lookup(F.col("prefix_tokens"), F.col("n"))
        for lookup in (tokens_in_prefix, longest_prefix_within)
    ]

    def find_max_prefix_length(text, budget):
        return max(
            end
            for end in range(len(text) + 1)
            if count(piece_model, text[:end]) <= budget
        )

    expected = [
        (n, count(piece_model, text[:n]), find_max_prefix_length(text, n))
        for text in texts
        for n in range(51)
    ]
    assert_rows_equal(lookups_df.select("n", *lookup_columns), expected)


def test_empty_input_returns_no_rows_and_null_text_counts_zero(spark, piece_model):
    assert_rows_equal(
        count_tokens(create_documents_df(spark, []), piece_model, budget=9), []
    )
    assert_rows_equal(
        count_tokens(create_documents_df(spark, [(1, None)]), piece_model, budget=9),
        [(1, 0, 0, 0, 0)],
    )
