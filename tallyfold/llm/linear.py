"""Shared text classifier utilities: sparse feature hashing, sharded training and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyfold.llm.batches import iter_slices, map_slices

# Large enough that hash collisions between neutral and highly predictive words are rare.
NUM_FEATURES = 1 << 24
# Index of the constant feature (1 in every row), whose weight is the intercept.
BIAS_INDEX = 0


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows as flat ``columns`` and ``values``. Each row starts with ``BIAS_INDEX``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def width(self) -> int:
        """Return the length of a dense vector that covers every column."""
        return self.columns.max() + 1

    def dot(self, weights: pd.Series) -> np.ndarray:
        """Return the dot product of each row with a sparse vector indexed by column."""
        aligned_weights = weights.reindex(self.columns, fill_value=0.0).to_numpy()
        return np.bincount(self.owners(), aligned_weights * self.values)


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model on hashed features that stores only non-zero weights."""

    featurize: Featurizer
    weights: Broadcast[pd.Series]

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 from the text alone. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.featurize(texts).dot(self.weights.value)))

        return map_slices(predict_proba, text, "double")

    def classify(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Add ``score`` and ``predicted`` columns to ``documents``, replacing any existing ones."""
        scored = documents.withColumn("score", self.score(col("text")))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def count_features(
    num_texts: int, feature_groups: Iterable[tuple[np.ndarray, np.ndarray]]
) -> SparseRows:
    """Count each feature's occurrences per text, given (hashes, hash count per text) pairs."""
    row_offsets = np.arange(num_texts) * NUM_FEATURES
    flat_indices = [
        np.repeat(row_offsets, counts)
        + (hashes % (NUM_FEATURES - 1)).view(np.int64)
        + 1
        for hashes, counts in feature_groups
    ]
    unique_indices, counts = np.unique(
        np.concatenate([row_offsets + BIAS_INDEX, *flat_indices]), return_counts=True
    )
    lengths = np.diff(
        np.searchsorted(unique_indices, row_offsets), append=len(unique_indices)
    )
    return SparseRows(
        lengths,
        (unique_indices % NUM_FEATURES).astype(np.int32),
        counts.astype(np.float32),
    )


def sample_labels(
    labels: DataFrame, max_rows: int, documents: DataFrame | None = None
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct (``doc_id``, ``label``) pairs.

    If ``documents`` is given, orphaned labels are dropped first so they do not use up the limit.
    """
    valid_labels = labels.dropna().distinct()
    if documents is not None:
        valid_labels = valid_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    hashed_labels = valid_labels.withColumn("lot", xxhash64("doc_id", "label"))
    return hashed_labels.orderBy("lot", "doc_id", "label").limit(max_rows)


def fit_in_shards(
    documents: DataFrame,
    sample: DataFrame,
    featurize: Featurizer,
    fit: Callable[[SparseRows, np.ndarray], np.ndarray],
    shard_rows: int,
) -> TextClassifier:
    """Split ``sample`` into stratified shards, ``fit`` each in a task, and average the weights.

    The sample size limit also bounds the broadcast of its ids. Texts stay on the executors. If
    several documents share an id, the first of their texts in sort order is used.
    """
    spark = documents.sparkSession
    sorted_sample = sample.toArrow().sort_by(
        [("label", "ascending"), ("lot", "ascending")]
    )
    num_shards = max(math.ceil(len(sorted_sample) / shard_rows), 1)
    sharded_sample = sorted_sample.append_column(
        "shard", pa.array(np.arange(len(sorted_sample), dtype=np.int32) % num_shards)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(spark.createDataFrame(sharded_sample)), "doc_id")
        .groupBy("shard", "lot", "label")
        .agg(F.min("text").alias("text"))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        batches = [
            featurize(texts)
            for chunk in shard["text"].chunks
            for texts in iter_slices(chunk)
        ]
        fields = zip(
            *((batch.lengths, batch.columns, batch.values) for batch in batches)
        )
        lengths, columns, values = map(np.concatenate, fields)
        # Reindex columns by first occurrence to keep the dense vectors short and the bias first.
        local_indices, features = pd.factorize(columns)
        weights = fit(
            SparseRows(lengths, local_indices, values), shard["label"].to_numpy()
        )
        return pa.table({"feature": features, "weight": weights}).filter(weights != 0)

    by_shard = examples.repartitionById(num_shards, "shard").groupBy("shard")
    by_feature = by_shard.applyInArrow(fit_shard, "feature int, weight double").groupBy(
        "feature"
    )
    # Sum as decimals so the result does not depend on the order in which the shards finish.
    mean_weight = (
        F.sum(col("weight").cast("decimal(18,12)")).cast("double") / num_shards
    )
    model = (
        by_feature.agg(mean_weight.alias("weight"))
        .toArrow()
        .to_pandas()
        .set_index("feature")["weight"]
    )
    return TextClassifier(featurize, spark.sparkContext.broadcast(model))
