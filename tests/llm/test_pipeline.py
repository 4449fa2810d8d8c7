"""Stage-by-stage pipeline tests on synthetic documents with injected duplicates and junk text."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.documents import create_documents_df, generate_text
from tracemill.scratch import materialise

CLEAN = range(30)
JUNK = range(100, 104)
EXACT_COPIES = range(200, 203)
NEAR_COPIES = range(300, 303)


@pytest.fixture
def planted(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 60_000 if doc_id < 3 else 80) for doc_id in CLEAN]
    documents = [
        *zip(CLEAN, clean_texts),
        (9, clean_texts[9]),
        (None, generate_text(rng, 80)),
    ]
    documents += zip(JUNK, [None, "", "12 34 ## 56", "ένα κείμενο σε άλλη γλώσσα"])
    documents += zip(
        EXACT_COPIES, [clean_texts[5], clean_texts[5].upper(), clean_texts[6]]
    )
    documents += zip(
        NEAR_COPIES,
        [
            f"{clean_texts[0]} onst",
            f"aner {clean_texts[1]}",
            clean_texts[7].replace(" ", "\n"),
        ],
    )
    is_labelled = F.col("doc_id") < 20
    return create_documents_df(spark, documents).withColumns(
        {"lang": F.when(is_labelled, "en"), "source": F.when(is_labelled, "s")}
    )


def test_each_stage_drops_only_expected_rows(spark, planted):
    ids_after_language = [*CLEAN, 9, None, *EXACT_COPIES, *NEAR_COPIES]
    ids_after_exact_dedup = list(set(ids_after_language) - {5, 200, 6})
    ids_after_near_dedup = list(set(ids_after_exact_dedup) - set(NEAR_COPIES))

    docs = planted
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES,
        [ids_after_language, ids_after_exact_dedup, ids_after_near_dedup],
    ):
        docs = materialise(stage(spark, docs, "unused"))
        assert docs.dtypes == planted.dtypes
        assert sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        ) == sorted(expected_ids, key=str)
    assert set(docs.collect()) <= set(planted.collect())

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert set(token_counts) == set(ids_after_near_dedup) and sum(
        len(piece.ids) for piece in pieces
    ) == 4 * sum(token_counts.values())


def test_empty_corpus_returns_no_rows(spark, planted, tmp_path):
    planted.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
