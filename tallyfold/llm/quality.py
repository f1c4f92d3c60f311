"""Classify text quality using logistic regression on hashed word n-grams.

Features are n-grams of words and of word shapes, such as ``Aa,`` or ``A!!``, so that signals like
all-caps text, symbol noise and repetition generalise to unseen words and languages. Weights are
trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., 2013), whose L1 penalty
leaves most of them at exactly zero.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.llm.batches import lengths_to_offsets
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
from tallyfold.llm.words import WHITESPACE_TABLE, hash_ngrams, mix64, split_words

THRESHOLD = 0.7

# A word's shape is the character classes of its first and last two bytes. Symbols are unchanged.
_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_CHAR_CLASS_TABLE = bytes.maketrans(
    _LETTERS + (string.ascii_uppercase + string.digits + string.whitespace).encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10 + b" " * len(string.whitespace),
)
# Sentinel shape for a word that repeats the previous word.
_REPEAT = 1


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.5
    l2: float = 0.05
    epochs: int = 3

    def fit(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Run ``epochs`` passes of per-row online updates and return the weights."""
        z = np.zeros(rows.width())
        squared_grad_sum = np.zeros(rows.width())
        for _ in range(self.epochs):
            for (start, end), label in zip(
                pairwise(lengths_to_offsets(rows.lengths)), labels
            ):
                columns = rows.columns[start:end]
                values = rows.values[start:end]
                old_norm = np.sqrt(squared_grad_sum[columns])
                weights = self._leader(z[columns], old_norm)
                gradient = (sigmoid(weights @ values) - label) * values
                new_norm = np.hypot(old_norm, gradient)
                z[columns] += gradient - (new_norm - old_norm) / self.alpha * weights
                squared_grad_sum[columns] = new_norm**2
        return self._leader(z, np.sqrt(squared_grad_sum))

    def _leader(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    shard_rows: int = 2_000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> TextClassifier:
    """Train on full texts and ``labels`` (``doc_id``, and ``quality`` as 1 for good or 0 for bad).

    Uses a deterministic sample of at most ``max_rows`` labelled rows, with ``shard_rows`` per task.
    Null and orphaned labels are dropped, and the rest are deduplicated. Null texts are treated as
    empty, and other columns are ignored. Without training data, every score is 0.5.
    Time and memory per text are linear in its word count.
    """
    binary_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    sample = sample_labels(binary_labels, max_rows, documents)
    return fit_in_shards(documents, sample, _featurize, optimizer.fit, shard_rows)


def drop_low_quality(
    documents: DataFrame, classifier: TextClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose text scores at least ``threshold``.

    If the classifier has no learned weights, its scores are uninformative and every row is kept.
    """
    if classifier.weights.value.empty:
        return documents
    return documents.filter(classifier.score(col("text")) >= threshold)


def quality_classifier_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being good prose, holding out a quarter of labels."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scored = train_quality_classifier(documents, labels).classify(documents, THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _featurize(texts: pa.Array) -> SparseRows:
    """Return the square root of each unigram and bigram count, normalised by text length."""
    words = split_words(texts, WHITESPACE_TABLE)
    char_classes = split_words(texts, _CHAR_CLASS_TABLE).data
    hashes = words.hashes()
    last_offsets = words.starts + words.lengths - 1
    shapes = np.zeros(len(hashes), np.uint64)
    for offsets in (words.starts, last_offsets - 1, last_offsets):
        shapes = shapes << 8 | char_classes[offsets]
    shapes[1:][(np.diff(hashes) == 0) & (np.diff(words.owners()) == 0)] = _REPEAT

    sequences = [(hashes, words.counts), (mix64(shapes), words.counts)]
    counts = count_features(
        len(texts), [*sequences, *(hash_ngrams(*s, 2) for s in sequences)]
    )
    text_lengths = np.repeat(
        np.maximum(words.counts, 1).astype(np.float32), counts.lengths
    )
    values = np.where(
        counts.columns == BIAS_INDEX, 1, np.sqrt(counts.values / text_lengths)
    )
    return SparseRows(counts.lengths, counts.columns, values)
