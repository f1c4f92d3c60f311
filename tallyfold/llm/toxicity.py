"""Trains a toxicity classifier with positive-unlabelled (PU) learning, without negative labels.

Unlabelled text is a mixture of toxic and clean in a known proportion, the class prior. The risk on
clean text can thus be estimated as the risk on unlabelled text minus its toxic share. A flexible
model overfits by driving that estimate below zero, so it is clamped at zero. This is the
non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyfold.llm.corpus import in_fold, read_table
from tallyfold.llm.linear import (
    BIAS_INDEX,
    SparseRows,
    TextClassifier,
    count_features,
    sample_labels,
    fit_in_shards,
    sigmoid,
)
from tallyfold.llm.words import ALPHANUMERIC_TABLE, split_words

THRESHOLD = 0.5

# Word prefixes of these lengths are features too, so weights generalise across inflected forms.
_STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class NonNegativeRiskOptimizer:
    """Minimises the non-negative PU risk with AdaGrad.

    The bias is fixed at the prior's log odds and word weights are non-negative, so benign text
    cannot offset a toxic word. Positives use log loss. Negatives use twice the score's excess over
    the prior, which is bounded and so limits the influence of unlabelled toxic texts.

    The positive loss scales word weights by ``evidence``. Otherwise weight would be spread across
    the toxic words of each example, and texts with fewer of them would be false negatives.

    A feature is selected if it occurs in at least ``min_support`` positives and its estimated
    precision is at least ``min_lift`` of the way from the prior to 1. The ``l1`` and ``l2``
    penalties and the ``damping`` of early steps are relative to the loss of one positive example.
    """

    steps: int = 300
    rate: float = 1.0
    damping: float = 15.0
    l1: float = 0.25
    l2: float = 0.1
    min_support: int = 2
    min_lift: float = 0.3
    evidence: float = 0.35

    def fit(self, prior: float, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return weights fitted to rows labelled 1 (confirmed toxic) or 0 (unlabelled)."""
        weights = np.zeros(rows.width())
        weights[BIAS_INDEX] = math.log(prior / (1 - prior))
        if labels.all() or not labels.any():
            return weights
        positive_weights = prior * labels / labels.sum()
        unlabelled_weights = (1 - labels) / (1 - labels).sum()
        negative_weights = unlabelled_weights - positive_weights

        row_indices = rows.owners()
        support, positive_mass, unlabelled_mass = (
            np.bincount(rows.columns, row_weights[row_indices])
            for row_weights in (labels, positive_weights, unlabelled_weights)
        )
        has_lift = positive_mass >= unlabelled_mass * (
            prior + self.min_lift * (1 - prior)
        )
        is_selected = ((support >= self.min_support) & has_lift)[rows.columns] & (
            rows.columns != BIAS_INDEX
        )
        feature_ids, columns = np.unique(rows.columns[is_selected], return_inverse=True)
        row_indices, loss_scale = row_indices[is_selected], positive_weights.max()

        coefs = np.zeros(len(feature_ids))
        grad_sq_sum = np.full(len(feature_ids), (self.damping * loss_scale) ** 2)
        for _ in range(self.steps):
            logit_offsets = np.bincount(row_indices, coefs[columns], len(labels))
            scores, discounted_scores = (
                sigmoid(weights[BIAS_INDEX] + logit_offsets * scale)
                for scale in (1, self.evidence)
            )
            row_gradients = positive_weights * (discounted_scores - 1) * self.evidence
            negative_risk = 2 * negative_weights @ (scores - prior)
            if negative_risk > 0:
                row_gradients += 2 * negative_weights * scores * (1 - scores)
            gradient = (
                np.bincount(columns, row_gradients[row_indices])
                + (self.l1 + self.l2 * coefs) * loss_scale
            )
            grad_sq_sum += gradient**2
            coefs = np.maximum(coefs - self.rate * gradient / np.sqrt(grad_sq_sum), 0)
        weights[feature_ids] = coefs
        return weights


def train_toxicity_classifier(
    documents: DataFrame,
    positives: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    shard_rows: int = 10_000,
    optimizer: NonNegativeRiskOptimizer = NonNegativeRiskOptimizer(),
) -> TextClassifier:
    """Train a classifier from the toxic ``doc_id`` values in ``positives`` and unlabelled text.

    ``prior`` is the toxic fraction of ``documents``. Training uses deterministic samples of at most
    ``max_positives`` positives and ``max_unlabelled`` of all documents, ``shard_rows`` per task.
    Null and unmatched ids are skipped, and duplicates count once. Null texts are treated as empty,
    and other columns are ignored. Without positives, every score equals the prior. Time and memory
    per text are linear in its word count.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    positive_sample = sample_labels(
        positives.select("doc_id", lit(1).alias("label")), max_positives, documents
    )
    unlabelled_sample = sample_labels(
        documents.select("doc_id", lit(0).alias("label")), max_unlabelled
    )
    fit = partial(optimizer.fit, prior)
    return fit_in_shards(
        documents, positive_sample.union(unlabelled_sample), _featurize, fit, shard_rows
    )


def toxicity_classifier_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a fifth of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(0, 5)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    # Negative labels only estimate the prior, smoothed with a pseudocount of one toxic row in ten.
    prior = labels.agg(
        (count_if(col("toxic") == 1) + 1) / (count("toxic") + 10)
    ).first()[0]
    positives = labels.filter(col("toxic") == 1)
    classifier = train_toxicity_classifier(
        documents.filter(~is_held_out), positives, prior
    )
    scored = classifier.classify(documents, THRESHOLD)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _featurize(texts: pa.Array) -> SparseRows:
    """Build binary word and stem features for each text, without length normalisation."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    forms = [words, *map(words.stems, _STEM_BYTES)]
    counts = count_features(
        len(texts), [(form.hashes(), words.counts) for form in forms]
    )
    return SparseRows(counts.lengths, counts.columns, np.ones_like(counts.values))
