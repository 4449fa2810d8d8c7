"""Regularised linear models over hashed features, with a train/test split by job.

Feature hashing handles any number of users and programs without a vocabulary or a join, and ignores null
and unseen values. The penalty acts as a prior that shrinks the coefficients of rare values towards zero.

Values that collide in a hash bucket share a coefficient. Unless ``hashed_features`` sets the number of
buckets, there are at least 16 per distinct value, capped at 2^24 to bound the model size. Only buckets
populated by training rows get a coefficient, so empty buckets cost nothing. Training runs until the
loss converges, and emits a ``ConvergenceWarning`` if it reaches ``max_iterations`` first.
"""

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tracemill.operators.groups import KeyGroups
from tracemill.scratch import materialise

MAX_ITERATIONS = 1000

_HOLDOUT_MODULUS = 5
_BUCKETS_PER_VALUE = 16
_MIN_BUCKETS, _MAX_BUCKETS = 2**13, 2**24
_TOLERANCE = 1e-4


class ConvergenceWarning(UserWarning):
    """Emitted when training reaches the iteration limit before converging."""


def check_convergence(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        message = f"the fit has not converged after {iterations} iterations; raise max_iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)


def is_held_out_job() -> Column:
    """Return whether the row's job is held out. Splitting by job prevents leakage between a job's similar tasks."""
    return F.col("job_id") % _HOLDOUT_MODULUS == 0


def add_job_weights(job_groups: KeyGroups, examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 per job, so that a few very large jobs do not dominate the model."""
    return job_groups.totals(examples, weight=F.count("*")).withColumn(
        "weight", 1 / F.col("weight")
    )


def predict_probability(
    examples: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    hashed_features: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit logistic regression on rows that are not ``held_out`` and add ``prediction``, the probability that ``label`` is 1."""
    hashed, train_stats = _prepare_features(
        examples, categories, numbers, hashed_features
    )
    if train_stats.least == train_stats.greatest:
        return hashed.withColumn(
            "prediction", F.lit(0.5 if train_stats.least is None else train_stats.least)
        )
    model = _fit(
        LogisticRegression(family="binomial"), hashed, train_stats, max_iterations
    )
    return model.transform(hashed).withColumn(
        "prediction", vector_to_array("probability")[1]
    )


def predict_number(
    examples: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    hashed_features: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit ridge regression on ``label`` and add a ``prediction`` column, clipped to the training label range."""
    hashed, train_stats = _prepare_features(
        examples, categories, numbers, hashed_features
    )
    if train_stats.least == train_stats.greatest:
        return hashed.withColumn("prediction", F.lit(train_stats.least or 0.0))
    model = _fit(LinearRegression(solver="l-bfgs"), hashed, train_stats, max_iterations)
    clipped = F.least(
        F.greatest("prediction", F.lit(train_stats.least)), F.lit(train_stats.greatest)
    )
    return model.transform(hashed).withColumn("prediction", clipped)


def _prepare_features(
    examples: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    hashed_features: int | None,
) -> tuple[DataFrame, Row]:
    """Return the examples with ``features``, and the training set's total ``weight`` and label range (``least``, ``greatest``)."""
    materialised = materialise(examples)
    cardinality_expr = " + ".join(
        f"approx_count_distinct({name})" for name in categories
    )
    stat_exprs = (
        "sum(weight) AS weight",
        "min(label) AS least",
        "max(label) AS greatest",
        f"{cardinality_expr} AS n_values",
    )
    train_stats = (
        materialised.filter(~F.col("held_out")).selectExpr(*stat_exprs).first()
    )
    target_buckets = 1 << (train_stats.n_values * _BUCKETS_PER_VALUE).bit_length()
    hasher = FeatureHasher(
        numFeatures=hashed_features
        or min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS),
        inputCols=[*categories, *numbers],
        categoricalCols=list(categories),
        outputCol="features",
    )
    return _drop_empty_buckets(hasher.transform(materialised)), train_stats


def _drop_empty_buckets(hashed: DataFrame) -> DataFrame:
    """Reindex the sparse ``features`` to the buckets populated by training rows; the rest would get zero coefficients.

    Each training iteration broadcasts the coefficients and collects a gradient, both dense and the size of ``features``.
    """
    features = F.unwrap_udt("features")
    buckets = (
        hashed.filter(~F.col("held_out"))
        .select(F.explode(features["indices"]))
        .distinct()
    )
    active_buckets = hashed.sparkSession.sparkContext.broadcast(
        np.sort(buckets.toArrow().column(0).to_numpy())
    )

    @F.arrow_udf(VectorUDT())
    def reindex_vectors(vectors: pa.Array) -> pa.Array:
        vector_type, _, indices, values = vectors.flatten()
        old_indices = indices.flatten().to_numpy()
        new_indices = np.searchsorted(active_buckets.value, old_indices)
        is_active = (
            np.searchsorted(active_buckets.value, old_indices, side="right")
            > new_indices
        )
        old_offsets = np.r_[0, indices.value_lengths().to_numpy().cumsum()]
        new_offsets = pa.array(np.r_[0, is_active.cumsum()][old_offsets], pa.int32())
        fields = [
            vector_type,
            # Training requires at least one feature, even if all training inputs are null.
            np.full(len(vectors), max(len(active_buckets.value), 1), np.int32),
            pa.ListArray.from_arrays(
                new_offsets, new_indices[is_active].astype(np.int32)
            ),
            pa.ListArray.from_arrays(new_offsets, values.flatten().filter(is_active)),
        ]
        return pa.StructArray.from_arrays(fields, vectors.type.names)

    return hashed.withColumn("features", reindex_vectors(features))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    hashed: DataFrame,
    train_stats: Row,
    max_iterations: int,
) -> Model:
    """Fit on the training rows. The loss is a mean, so a penalty of 1 / total weight gives the same prior at any data size."""
    estimator.setParams(
        weightCol="weight",
        regParam=1 / train_stats.weight,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    model = estimator.fit(hashed.filter(~F.col("held_out")))
    check_convergence(model.summary.totalIterations, max_iterations)
    return model
