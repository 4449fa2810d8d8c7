"""Language identification by Bayesian fusion of text, declared language, URL suffix and host evidence.

    posterior(language) ~ host prior * P(text | language) * P(declared | language) * P(suffix | language)

The text model is naive Bayes over hashed byte trigrams. The host prior is estimated from the other input texts:
their text-only posteriors are summed per host, domain and suffix, and each level is smoothed towards its parent.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm import web
from tracemill.llm.batches import (
    SPACE,
    BatchIterator,
    Ragged,
    map_batches,
    map_texts,
    slice_text_batches,
)
from tracemill.llm.corpus import bind_once, text_or_empty
from tracemill.llm.selection import document_key, filter_kept_documents
from tracemill.scratch import materialise

UNDETERMINED_LANGUAGE = "und"
SAMPLE_PER_LANGUAGE = 5000
MAX_LANGUAGES = 256

# Trigram hashing needs about 30 bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 19
_BUCKET_BITS = 17
_NO_TRIGRAM_BUCKET = 1 << _BUCKET_BITS
# Each byte appears in three trigrams, so the summed log likelihood counts its evidence three times.
_OVERLAP = 3
_MIN_KNOWN_FREQUENCY = 1e-5
_UNSEEN_FREQUENCY = 1e-7
# A language's coverage threshold is a low quantile of its labelled texts' coverage, scaled by a margin that allows
# for names, code and quotations.
_ODD_SHARE, _COVERAGE_MARGIN = 0.01, 0.6
_COVERAGE_BINS = 1000
# Byte lookup table that lower-cases A-Z and maps non-letter ASCII to a space.
_BYTE_NORMALISATION_TABLE = np.uint32(
    [
        byte if byte > 127 or chr(byte).isalpha() else SPACE
        for byte in bytes(range(256)).lower()
    ]
)


@dataclass(frozen=True)
class TrigramModel:
    """Naive Bayes model holding relative trigram bucket ``frequencies``, with one row per entry in ``languages``.

    ``min_coverages`` holds each language's coverage threshold: the fraction of a text's trigrams that must be known.
    """

    languages: tuple[str, ...]
    frequencies: np.ndarray
    min_coverages: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and acceptance thresholds for language identification.

    A declared language and a country suffix multiply that language's odds by ``declared_odds`` and ``suffix_odds``.
    Each level of the host prior weights its parent as ``smoothing`` pseudo-counts. ``foreign_share`` of the prior is
    spread uniformly over all languages, so that the host cannot override an unambiguous text. A text is accepted if
    its posterior reaches ``min_confidence`` and its trigram coverage in the text-only language reaches the learned
    threshold minus the standard error for the text's length, with ``min_coverage`` as a lower bound.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    foreign_share: float = 0.02
    min_confidence: float = 0.5
    min_coverage: float = 0.3


def fit_trigram_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> TrigramModel:
    """Fit a trigram model on a hash-based sample of about ``sample_per_language`` full texts per ``lang`` label.

    Each language's coverage threshold is then calibrated on all of its labelled texts.

    Unlabelled rows are ignored, as are languages whose texts contain no letters. With no usable training data, the
    model contains only ``und`` and accepts no text. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    label_counts = (
        labelled_df.filter(F.col("lang").isNotNull())
        .groupBy("lang")
        .count()
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    labels = [label for label, _ in label_counts]
    label_index = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    label_count = F.get(
        F.lit([count for _, count in label_counts]).cast("array<long>"), label_index
    )
    sampled_df = labelled_df.filter(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), label_count)
        < sample_per_language
    )

    training_df = sampled_df.select(
        label_index.alias("language"), text_or_empty().alias("text")
    )
    partial_counts_df = map_batches(training_df, _count_trigrams, "cell long, n long")
    cell_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(labels), _NO_TRIGRAM_BUCKET), np.float32)
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    if not len(nonempty_rows):
        return TrigramModel(
            (UNDETERMINED_LANGUAGE,),
            np.zeros((1, _NO_TRIGRAM_BUCKET), np.float32),
            np.zeros(1),
        )
    frequencies = counts[nonempty_rows] / counts[nonempty_rows].sum(
        axis=1, keepdims=True
    )
    model = TrigramModel(
        tuple(labels[i] for i in nonempty_rows),
        frequencies,
        np.zeros(len(nonempty_rows)),
    )
    return replace(
        model, min_coverages=_compute_coverage_thresholds(labelled_df, model)
    )


def identify_languages(
    df: DataFrame,
    model: TrigramModel,
    tag: Column,
    address: Column | None = None,
    declared: Column | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Identify each row's language from its full ``text``, ``address`` (a URL or host) and ``declared`` language.

    Returns the row's ``tag``, the predicted ``language``, its posterior ``confidence``, the text-only prediction
    ``text_language``, the trigram ``coverage`` in that language, and an ``accepted`` flag.

    Texts that are null, empty, have no letters or match no known language are rejected as ``und`` with confidence 0.
    A null or unknown declared language or suffix adds no evidence, and rows without an address count as one host.
    Ties go to the language that sorts first. Duplicate rows are counted separately. Extra columns are ignored.
    """
    null_string = F.lit(None).cast("string")
    features_df = df.select(
        tag.alias("tag"),
        text_or_empty().alias("text"),
        web.host(null_string if address is None else address).alias("host"),
        web.extract_primary_language(
            null_string if declared is None else declared
        ).alias("declared"),
    ).withColumn("hinted", web.language_for_tld(web.suffix(F.col("host"))))
    # The broadcast size is bounded: at most MAX_LANGUAGES rows with a fixed number of buckets each.
    tables = df.sparkSession.sparkContext.broadcast(_build_scoring_tables(model))
    score_schema = "coverage double, is_known boolean, log_likelihood array<double>, vote array<double>"
    score_fn = partial(_score_batch, tables, model.min_coverages, fusion.min_coverage)
    scored_df = materialise(
        map_texts(features_df, score_fn, score_schema, _SLICE_BYTES)
    )

    # Both sides of the join are materialised, so Spark can split the skewed partition of a dominant host.
    joined_df = scored_df.join(
        _aggregate_host_votes(scored_df, len(model.languages), fusion.smoothing), "host"
    )
    prior = _smooth_leave_one_out(
        "host_votes", "vote", F.col("above_host"), fusion.smoothing
    )
    fused_df = joined_df.withColumn(
        "log_odds", _log_odds(prior, model.languages, fusion)
    )

    is_known = F.col("is_known")
    normaliser = bind_once(
        F.array_max("log_odds"),
        lambda max_log_odds: _array_sum(
            F.transform("log_odds", lambda x: F.exp(x - max_log_odds))
        ),
    )
    confidence = F.when(is_known, 1 / normaliser).otherwise(0.0)

    def argmax_language(scores_col: str) -> Column:
        position = F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        return F.when(
            is_known, F.element_at(F.lit(list(model.languages)), position)
        ).otherwise(UNDETERMINED_LANGUAGE)

    return fused_df.select(
        "tag",
        argmax_language("log_odds").alias("language"),
        confidence.alias("confidence"),
        argmax_language("log_likelihood").alias("text_language"),
        "coverage",
        (is_known & (confidence >= fusion.min_confidence)).alias("accepted"),
    )


def filter_by_language(
    docs_df: DataFrame,
    model: TrigramModel,
    languages: Sequence[str] | None = None,
    **identify_options,
) -> DataFrame:
    """Return documents accepted by ``identify_languages``, restricted to ``languages`` if given, with all columns."""
    identified_df = identify_languages(
        docs_df, model, document_key(), **identify_options
    )
    is_target_language = (
        F.lit(True) if languages is None else F.col("language").isin(list(languages))
    )
    return filter_kept_documents(
        docs_df,
        identified_df.withColumn("kept", F.col("accepted") & is_target_language),
    )


def _log_odds(prior: Column, languages: Sequence[str], fusion: FusionConfig) -> Column:
    def language_log_odds(prior_prob: Column, i: Column) -> Column:
        language = F.lit(list(languages))[i]
        declared_log_odds = F.when(
            F.col("declared") == language, log(fusion.declared_odds)
        ).otherwise(0)
        suffix_log_odds = F.when(
            F.col("hinted") == language, log(fusion.suffix_odds)
        ).otherwise(0)
        mixed_prior = (
            1 - fusion.foreign_share
        ) * prior_prob + fusion.foreign_share / len(languages)
        return (
            F.log(mixed_prior)
            + F.col("log_likelihood")[i]
            + declared_log_odds
            + suffix_log_odds
        )

    return F.transform(prior, language_log_odds)


def _aggregate_host_votes(
    scored_df: DataFrame, n_languages: int, smoothing: float
) -> DataFrame:
    """Return each ``host`` with its summed ``host_votes`` and the ``above_host`` prior from all other hosts."""

    def sum_votes(votes_col: str, output_col: str) -> Column:
        return F.array(*(F.sum(F.col(votes_col)[i]) for i in range(n_languages))).alias(
            output_col
        )

    hosts_df = scored_df.groupBy("host").agg(sum_votes("vote", "host_votes"))
    hosts_df = materialise(hosts_df.withColumn("domain", web.domain(F.col("host"))))
    domains_df = hosts_df.groupBy("domain").agg(sum_votes("host_votes", "domain_votes"))
    domains_df = materialise(
        domains_df.withColumn("suffix", web.suffix(F.col("domain")))
    )
    global_votes = domains_df.agg(sum_votes("domain_votes", "all_votes")).scalar()
    suffixes_df = (
        domains_df.groupBy("suffix")
        .agg(sum_votes("domain_votes", "suffix_votes"))
        .withColumn("all_votes", global_votes)
    )

    uniform_prior = F.lit([1 / n_languages] * n_languages)
    suffixes_df = suffixes_df.withColumn(
        "above_suffix",
        _smooth_leave_one_out("all_votes", "suffix_votes", uniform_prior, smoothing),
    )
    domain_prior = _smooth_leave_one_out(
        "suffix_votes", "domain_votes", F.col("above_suffix"), smoothing
    )
    domains_df = domains_df.join(materialise(suffixes_df), "suffix").withColumn(
        "above_domain", domain_prior
    )
    host_prior = _smooth_leave_one_out(
        "domain_votes", "host_votes", F.col("above_domain"), smoothing
    )
    return materialise(
        hosts_df.join(domains_df, "domain").select(
            "host", "host_votes", host_prior.alias("above_host")
        )
    )


def _smooth_leave_one_out(
    group_votes_col: str, member_votes_col: str, prior: Column, prior_strength: float
) -> Column:
    """Return the Dirichlet mean of a group's votes, excluding the member's own votes to avoid double counting."""
    other_votes = F.zip_with(
        group_votes_col,
        member_votes_col,
        lambda group, member: F.greatest(group - member, F.lit(0.0)),
    )
    weights = F.zip_with(
        other_votes,
        prior,
        lambda votes, prior_prob: votes + prior_strength * prior_prob,
    )
    return bind_once(
        _array_sum(weights),
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _hash_trigrams(strings: pa.Array) -> Ragged:
    """Return the bucket of the trigram centred on each letter, or ``_NO_TRIGRAM_BUCKET`` elsewhere. No row is empty."""
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(" ", strings.cast(pa.string()), " ", "")
    )
    normalised = _BYTE_NORMALISATION_TABLE[padded.values]
    trigrams = np.roll(normalised, 1) << 16 | normalised << 8 | np.roll(normalised, -1)
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return Ragged(
        np.where(normalised == SPACE, _NO_TRIGRAM_BUCKET, buckets).astype(np.intp),
        padded.offsets,
    )


def _count_trigrams(batches: BatchIterator) -> BatchIterator:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        buckets = _hash_trigrams(batch["text"])
        cells = (
            np.repeat(batch["language"].to_numpy(), buckets.lengths)
            * np.intp(_NO_TRIGRAM_BUCKET)
            + buckets.values
        )
        yield pa.record_batch(
            pc.value_counts(cells[buckets.values != _NO_TRIGRAM_BUCKET]).flatten(),
            names=["cell", "n"],
        )


def _compute_coverage_thresholds(
    labelled_df: DataFrame, model: TrigramModel
) -> np.ndarray:
    """Compute each language's threshold from the coverage histogram of its correctly classified texts."""
    tables = labelled_df.sparkSession.sparkContext.broadcast(
        _build_scoring_tables(model)
    )
    texts_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    predictions_df = map_texts(
        texts_df,
        lambda batch: _predict_languages(tables, batch)[:2],
        "winner long, coverage double",
        _SLICE_BYTES,
    )
    predicted_language = F.get(
        F.lit(list(model.languages)), F.col("winner").cast("int")
    )
    is_correct = (predicted_language == F.col("lang")) & (F.col("coverage") > 0)
    coverage_bin = F.floor(F.col("coverage") * _COVERAGE_BINS).alias("step")
    bin_counts = (
        predictions_df.filter(is_correct)
        .groupBy("winner", coverage_bin)
        .count()
        .toArrow()
    )
    tables.destroy()

    histogram = np.zeros((len(model.languages), _COVERAGE_BINS + 1))
    histogram[bin_counts["winner"].to_numpy(), bin_counts["step"].to_numpy()] = (
        bin_counts["count"].to_numpy()
    )
    cumulative_counts = histogram.cumsum(axis=1)
    return (
        _COVERAGE_MARGIN
        * (cumulative_counts > _ODD_SHARE * cumulative_counts[:, -1:]).argmax(axis=1)
        / _COVERAGE_BINS
    )


def _build_scoring_tables(model: TrigramModel) -> list[np.ndarray]:
    """Build the known-trigram mask and log likelihoods by language and bucket. ``_NO_TRIGRAM_BUCKET`` is 0 in both."""
    tables = model.frequencies >= _MIN_KNOWN_FREQUENCY, np.log(
        model.frequencies + _UNSEEN_FREQUENCY
    )
    return [np.pad(table, ((0, 0), (0, 1))) for table in tables]


def _predict_languages(
    tables: Broadcast, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each text's predicted language index, coverage in that language, trigram count and log likelihoods."""
    (is_known_trigram, log_probs), (buckets, offsets) = tables.value, _hash_trigrams(
        batch["text"]
    )
    sum_per_text = partial(np.add.reduceat, indices=offsets[:-1], dtype=float)
    log_likelihood = (
        np.column_stack([sum_per_text(row[buckets]) for row in log_probs]) / _OVERLAP
    )
    predictions = log_likelihood.argmax(axis=1)
    known_counts = sum_per_text(
        is_known_trigram[np.repeat(predictions, np.diff(offsets)), buckets]
    )
    trigram_counts = np.maximum(sum_per_text(buckets != _NO_TRIGRAM_BUCKET), 1)
    return predictions, known_counts / trigram_counts, trigram_counts, log_likelihood


def _score_batch(
    tables: Broadcast, min_coverages: np.ndarray, floor: float, batch: pa.RecordBatch
) -> list:
    predictions, coverage, trigram_counts, log_likelihood = _predict_languages(
        tables, batch
    )
    thresholds = min_coverages[predictions]
    standard_error = np.sqrt(thresholds * (1 - thresholds) * _OVERLAP / trigram_counts)
    is_known = (coverage > 0) & (
        coverage >= np.maximum(thresholds - standard_error, floor)
    )
    odds = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    votes = odds / odds.sum(axis=1, keepdims=True) * is_known[:, None]
    row_offsets = np.arange(batch.num_rows + 1) * len(min_coverages)
    return [
        coverage,
        is_known,
        *(
            Ragged(matrix.ravel(), row_offsets).to_lists()
            for matrix in (log_likelihood, votes)
        ),
    ]
