"""Tests that linear models drop hash buckets unused in training without changing their predictions."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tracemill.learning.linear import (
    MAX_ITERATIONS,
    predict_number,
    predict_probability,
)

CATEGORIES = ["user", "program"]
NUMBERS = ["request"]
USERS, PROGRAMS = 5, 12
ESTIMATORS = {predict_probability: LogisticRegression, predict_number: LinearRegression}

pytestmark = pytest.mark.parametrize("predict", ESTIMATORS)


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic jobs. Some have all-null features, and half of the held-out jobs run a unique, unseen program."""
    rng = random.Random(0)
    rows = []
    for job in range(200):
        program = f"new-{job}" if job % 10 == 0 else f"program-{job % PROGRAMS}"
        features = (
            f"user-{rng.randrange(USERS)}",
            program,
            rng.choice([None, 0.0, rng.random()]),
        )
        label = float(rng.random() < job % PROGRAMS / PROGRAMS)
        rows.append(
            (job, *(features if job % 7 else [None] * 3), job % 5 == 0, label, 1.0)
        )
    schema = "job long, user string, program string, request double, held_out boolean, label double, weight double"
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.mark.parametrize("hashed_features", [None, 2**17])
def test_empty_buckets_do_not_increase_feature_count(
    examples, monkeypatch, predict, hashed_features
):
    original_fit = ESTIMATORS[predict].fit
    feature_counts = []

    def recording_fit(estimator, df):
        model = original_fit(estimator, df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(ESTIMATORS[predict], "fit", recording_fit)
    predict(examples, CATEGORIES, NUMBERS, hashed_features)
    assert feature_counts == [USERS + PROGRAMS + len(NUMBERS)]


@pytest.mark.parametrize("hashed_features", [16, 2**13], ids=["colliding", "roomy"])
def test_predictions_match_model_fit_on_all_buckets(examples, predict, hashed_features):
    hasher = FeatureHasher(
        numFeatures=hashed_features,
        inputCols=CATEGORIES + NUMBERS,
        outputCol="features",
    )
    hashed_df = hasher.transform(examples)
    train_df = hashed_df.filter("NOT held_out")
    params = {
        "regParam": 1 / train_df.count(),
        "standardization": False,
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-4,
    }
    if predict is predict_probability:
        scored_rows = (
            LogisticRegression(**params).fit(train_df).transform(hashed_df).collect()
        )
        expected = {row.job: row.probability[1] for row in scored_rows}
    else:
        scored_rows = (
            LinearRegression(solver="l-bfgs", **params)
            .fit(train_df)
            .transform(hashed_df)
            .collect()
        )
        expected = {row.job: min(max(row.prediction, 0), 1) for row in scored_rows}

    predictions_df = predict(examples, CATEGORIES, NUMBERS, hashed_features).select(
        "job", "prediction"
    )
    assert dict(predictions_df.collect()) == pytest.approx(expected, abs=1e-9)


def test_predicts_mean_label_when_all_training_features_are_null(examples, predict):
    masked_df = examples.withColumns(
        {name: F.when(F.col("held_out"), F.col(name)) for name in CATEGORIES + NUMBERS}
    )
    (mean_label,) = examples.filter("NOT held_out").agg(F.avg("label")).first()
    predictions = [
        row.prediction for row in predict(masked_df, CATEGORIES, NUMBERS).collect()
    ]
    assert predictions == pytest.approx([mean_label] * examples.count())
