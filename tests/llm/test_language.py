"""Tests for language identification: held-out accuracy and each signal. Inline pages and hosts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.documents import EDGE_CASE_DOCUMENTS, create_documents_df
from tracemill.llm import web
from tracemill.llm.corpus import read_table
from tracemill.llm.language import (
    fit_trigram_model,
    identify_languages,
    filter_by_language,
)
from tracemill.llm.queries import identified_languages

# EITHER is equally frequent in both synthetic training texts, so it is ambiguous on its own.
EITHER, GERMAN, FRENCH = "taxi", "wurm", "oeil"


@pytest.fixture(scope="module")
def even_model(spark):
    rows = [
        (1, f"{EITHER} {GERMAN}", "de"),
        (2, f"{EITHER} {FRENCH}", "fr"),
        (3, "ignored", None),
        (4, "123", "xx"),
    ]
    return fit_trigram_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def verdicts(spark, even_model):
    cases = {
        "declared": (EITHER, "http://a.test/", "FR-ca"),
        "declared_otherwise": (EITHER, "http://a.test/", "de"),
        "suffix": (EITHER, "http://b.fr/", None),
        "host": (EITHER, "https://user@French.mixed.org:80/x", None),
        "other_host": (EITHER, "german.mixed.org", "unknown"),
        "domain": (EITHER, "http://new.gaul.com/", None),
        "other_domain": (EITHER, "http://new.goth.com/", None),
        "clear_text": (GERMAN, "http://www.gaul.com/", "fr"),
        "other_clear_text": (FRENCH, "http://www.goth.com/", "de"),
        "foreign_script": ("чужой язык", "http://www.gaul.com/", "fr"),
        "no_letters": ("12 + 3", "http://www.gaul.com/", "fr"),
        "nothing": (None, None, None),
    }
    prior_pages = [(FRENCH, "french.mixed.org"), (GERMAN, "german.mixed.org")]
    prior_pages += [(FRENCH, "www.gaul.com"), (GERMAN, "www.goth.com")]
    rows = [(name, *case) for name, case in cases.items()] + [
        ("neighbour", *page, None) for page in prior_pages * 40
    ]
    pages_df = spark.createDataFrame(
        rows, "name string, text string, url string, declared string"
    )
    predictions_df = identify_languages(
        pages_df, even_model, F.col("name"), F.col("url"), F.col("declared")
    )
    return {row.tag: row for row in predictions_df.collect()}


@pytest.mark.parametrize(
    "case, language",
    {
        "declared": "fr",
        "declared_otherwise": "de",
        "suffix": "fr",
        "host": "fr",
        "other_host": "de",
        "domain": "fr",
        "other_domain": "de",
        "clear_text": "de",
        "other_clear_text": "fr",
    }.items(),
)
def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    verdicts, case, language
):
    assert (
        verdicts[case].language == language
        and verdicts[case].confidence > 0.75
        and verdicts[case].accepted
    )


def test_posteriors_follow_bayes_rule(verdicts):
    assert verdicts["declared"].confidence == pytest.approx(20 / 21, abs=1e-3)
    assert verdicts["suffix"].confidence == pytest.approx(5 / 6, abs=1e-3)
    # French has 1.5 of 42 votes in the suffix's other domain, and 40 of 41 on the domain's other host.
    suffix_prior = (1.5 + 10 * 0.5) / 52
    assert verdicts["domain"].confidence == pytest.approx(
        0.98 * (40 + 10 * suffix_prior) / 51 + 0.01, abs=1e-3
    )


@pytest.mark.parametrize("case", ["foreign_script", "no_letters", "nothing"])
def test_rejects_unrecognised_text_regardless_of_declared_language(verdicts, case):
    assert (
        verdicts[case].language,
        verdicts[case].confidence,
        verdicts[case].accepted,
    ) == ("und", 0, False)


def test_rejects_unknown_latin_script_languages_and_accepts_labelled_documents(
    spark, data_dir
):
    # Synthetic Finnish, Turkish and Italian sentences.
    unknown_language_rows = [
        (
            -1,
            "Tämä on lyhyt suomenkielinen lause, jossa kerrotaan että järven rannalla kasvaa vanhoja koivuja.",
        ),
        (
            -2,
            "Bugün hava çok güzel olduğu için çocuklar bahçede oyun oynuyor ve annelerini bekliyorlar.",
        ),
        (-3, "Oggi il tempo è bello e i bambini giocano nel giardino della scuola."),
    ]
    labelled_df = read_table(spark, str(data_dir / "sf0.1"), "documents")
    docs = labelled_df.unionByName(
        spark.createDataFrame(unknown_language_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    rejected_df = identify_languages(
        docs, fit_trigram_model(docs), F.col("doc_id")
    ).filter(~F.col("accepted"))
    assert_rows_equal(
        rejected_df.select("tag", "language"),
        [(doc_id, "und") for doc_id, _ in unknown_language_rows],
    )


def test_coverage_counts_only_trigrams_of_predicted_language(spark, even_model):
    docs = create_documents_df(spark, [(1, f"{GERMAN} {GERMAN} {GERMAN} {FRENCH}")])
    assert_rows_equal(
        identify_languages(docs, even_model, F.col("doc_id")).select(
            "language", "coverage"
        ),
        [("de", 0.75)],
    )


def test_identifies_held_out_documents_with_small_training_sample(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    is_held_out = F.xxhash64("text") % 2 == 0
    model = fit_trigram_model(docs.filter(~is_held_out), sample_per_language=20)
    predictions = identify_languages(
        docs.filter(is_held_out), model, F.col("lang")
    ).collect()
    assert (
        sum(row.accepted and row.language == row.tag for row in predictions)
        > 0.99 * len(predictions)
        > 400
    )


def test_identifies_every_page_and_document(spark, corpus):
    pages_df = read_table(spark, corpus, "pages").select(
        "page_id", web.extract_declared_language(F.col("html")).alias("lang")
    )
    labels = {(None, page_id): lang for page_id, lang in pages_df.collect()}
    labels |= {
        (row.doc_id, None): row.lang
        for row in read_table(spark, corpus, "documents").collect()
    }
    predictions = identified_languages(spark, corpus).collect()
    assert len(predictions) == len(labels)
    assert sum(
        row.language == row.text_language == labels[row[:2]] for row in predictions
    ) > 0.99 * len(predictions)


def test_every_edge_case_gets_a_prediction_and_ties_resolve_to_first_language(
    spark, even_model
):
    docs = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (99, f"{EITHER} " * 100_000)]
    )
    predictions_df = identify_languages(docs, even_model, F.col("doc_id")).select(
        "tag", "language"
    )
    assert_rows_equal(
        predictions_df,
        [*((doc_id, "und") for doc_id, _ in EDGE_CASE_DOCUMENTS), (99, "de")],
    )


def test_filter_keeps_requested_languages_and_preserves_schema_and_duplicates(
    spark, even_model
):
    docs = create_documents_df(
        spark,
        [(1, FRENCH), (1, FRENCH), (1, GERMAN), (None, FRENCH), (None, "?"), (2, None)],
    )
    filtered_df = filter_by_language(docs, even_model, ["fr"])
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [(1, FRENCH), (1, FRENCH), (None, FRENCH)]
    )


def test_unlabelled_corpus_is_rejected_and_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [(1, FRENCH)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    model = fit_trigram_model(docs)
    assert_rows_equal(
        identify_languages(docs, model, F.col("doc_id")),
        [(1, "und", 0.0, "und", 0.0, False)],
    )
    assert_rows_equal(identify_languages(docs.limit(0), model, F.col("doc_id")), [])


def test_parses_html_and_urls(spark):
    page = """<HTML data-lang=no xml:lang='de-AT'><script>t="</p>"</script>"""
    page += "<nav>x</nav>a<b>b&amp;<!-- c -->1 < 2<style>"
    html = F.lit(page)
    host = web.host(F.lit("HTTP://me:pw@Shop.Example.co.uk.:8080/a@b?c"))
    columns = (
        web.extract_declared_language(html),
        web.extract_visible_text(html),
        host,
        web.domain(host),
        web.suffix(host),
    )
    declared_language, visible_text, *url_parts = (
        spark.range(1).select(*columns).first()
    )
    assert (declared_language, visible_text.split()) == (
        "de-AT",
        ["a", "b", "1", "<", "2"],
    )
    assert url_parts == ["shop.example.co.uk", "example.co.uk", "uk"]
