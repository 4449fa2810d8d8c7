"""Score documents with a context-mixing model trained on the corpus itself."""

from functools import partial
from math import log10

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm import context_mixing, unigram
from tracemill.llm.batches import map_texts
from tracemill.llm.corpus import texts


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    common_tokens: int = unigram.MAX_COMMON_TOKENS,
    common_windows: int = context_mixing.MAX_BROADCAST_WINDOWS,
    **model_options,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full text of every row.

    Texts are tokenized into words, with A-Z lower-cased, plus an end token. Returns ``doc_id``, ``held_out`` and:

    - ``score``, the log10 probability under the context-mixing model (``model_options`` are passed to
      ``fit_mixing_model``), also expressed as total ``bits`` and as ``bits_per_byte`` over the ``n_bytes`` modelled;
    - ``base_score``, the log10 probability under a word unigram model with additive smoothing, along with the text's
      ``n_tokens``, its in-vocabulary token count ``n_known``, and the training set size ``train_tokens``.

    A null or empty text is just the end token. Rows where ``held_out`` is null are held out. Duplicate rows are each
    used for training and scored. With no training data, each byte costs 8 bits. Extra columns are ignored.
    ``common_tokens`` and ``common_windows`` cap the broadcast size. The rest is joined, so they do not affect scores.
    """
    texts_df = texts(docs_df, F.coalesce(held_out, F.lit(True))).withColumnRenamed(
        "tag", "held_out"
    )
    training_df = texts_df.filter(~F.col("held_out"))
    unigram_model = unigram.fit_unigram(training_df, common_tokens)
    mixing_model = context_mixing.fit_mixing_model(training_df, **model_options)
    costs = context_mixing.compute_window_costs(
        mixing_model, texts_df.filter("held_out"), common_windows
    )
    mixing_model.table.common.destroy()

    score_fn = partial(
        _score_batch, mixing_model.contexts, costs.common, unigram_model.common
    )
    partial_scores_df = map_texts(
        texts_df,
        score_fn,
        f"{context_mixing.BATCH_COLUMNS}, {unigram.PARTIAL_SCORE_SCHEMA}",
    )
    scored_df = unigram.finish_scores(
        context_mixing.finalise_scores(partial_scores_df, costs), unigram_model
    )
    # The scores are already materialised, so both broadcasts can be released from the executors.
    costs.common.destroy()
    unigram_model.common.destroy()
    return scored_df.withColumns(
        {
            "score": -log10(2) * F.col("bits"),
            "bits_per_byte": F.col("bits") / F.col("n_bytes"),
        }
    )


def _score_batch(
    contexts: context_mixing.ContextIndexer,
    costs: Broadcast,
    common: Broadcast,
    batch: pa.RecordBatch,
) -> list:
    tokens = unigram.tokenize(batch["text"])
    return [
        *context_mixing.score_common_windows(contexts, costs.value, tokens),
        *unigram.score_common_tokens(common.value, tokens),
    ]
