"""Logistic regression helpers shared by the prediction models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log


def smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of success with Laplace (add-one) smoothing."""
    return log((successes + 1) / (trials - successes + 1))


def with_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
) -> DataFrame:
    """Add the probability of ``label_col``, from a logistic regression fitted to ``train_df``.

    The ``features`` must be finite and non-null. If either class is absent, no model is fitted and
    every row gets the smoothed positive rate of the training set.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    n_examples, n_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if n_positives in (0, n_examples):
        return df.withColumn(output_col, lit((n_positives + 1) / (n_examples + 2)))

    # Regularisation scales as 1/n, so it stabilises small datasets and barely affects large ones.
    estimator = LogisticRegression(regParam=5 / n_examples, maxIter=30, tol=1e-4)
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"),
            col(label_col).cast("double").alias("label"),
        )
    )
    # Score with a column expression to stay in codegen and avoid shipping the model to executors.
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return df.withColumn(output_col, 1 / (1 + exp(-sum(terms, lit(model.intercept)))))
