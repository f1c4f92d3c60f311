"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as one DataFrame per depth.

Each level has one row per frequent n-gram of a given length: its ``key``, the keys of its
``context`` and last ``word``, its ``count``, and the ``probability`` of the word given the context.
``suffix`` is the key of the n-gram without its first word, which predicts the same word one level
closer to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, log10, rint

from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

_MASS_UNIT = 2.0**-56


def build_root_level(unigrams: DataFrame, probability: Column) -> DataFrame:
    """Build the empty-context level from ``unigrams``, which has ``key`` and ``count`` columns."""
    empty_key = lit(0).cast("long")
    return unigrams.withColumns(
        {
            "context": empty_key,
            "word": col("key"),
            "suffix": empty_key,
            "probability": probability,
        }
    )


def build_next_level(
    ngrams: DataFrame, previous_level: DataFrame, discount: float
) -> DataFrame:
    """Build a level from the counts in ``ngrams``, smoothed by absolute discounting.

    Also adds the context's ``total`` count, the context's suffix as ``parent``, and the probability
    ``inherited`` from that parent. The context and the suffix of a frequent n-gram are both in
    ``previous_level``.
    """
    contexts = previous_level.select("key", "count", "suffix").toDF(
        "context", "total", "parent"
    )
    suffixes = previous_level.select("context", "word", "key", "probability").toDF(
        "parent", "word", "suffix", "inherited"
    )
    joined = lookup_join(
        lookup_join(ngrams, contexts, "context"), suffixes, ["parent", "word"]
    )
    return joined.withColumn("probability", (col("count") - discount) / col("total"))


def compute_log_prob_terms(
    levels: Sequence[DataFrame], min_gain: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``key``, ``count`` and each n-gram's additive log10 probability ``term``.

    A context is retained if its count times the Kullback-Leibler divergence from its suffix exceeds
    ``min_gain`` nats per stored continuation, or if it is a suffix of a retained context.

    A retained context scales its suffix's predictions by a backoff weight, whose log is its term.
    The term of a stored continuation replaces the backed-off probability with its own. Adding the
    terms of a text's n-grams to its unigram score therefore gives its score under the full tree.
    """
    prob = col("probability")
    parent_prob = col("inherited")
    remaining_mass = 1 - _deterministic_sum(prob)
    backoff = remaining_mass / (1 - _deterministic_sum(parent_prob))
    kl_divergence = _deterministic_sum(
        prob * log(prob / parent_prob)
    ) + remaining_mass * log(backoff)
    exceeds_min_gain = col("total") * kl_divergence > min_gain * count("*")

    retained_contexts = None
    for level in reversed(levels[1:]):
        contexts = level.groupBy("context", "parent", "total").agg(
            log10(backoff).alias("log_backoff"), exceeds_min_gain.alias("retained")
        )
        if retained_contexts is not None:
            required_parents = retained_contexts.select(
                col("parent").alias("context"), lit(True).alias("needed")
            )
            contexts = contexts.join(required_parents.distinct(), "context", "left")
            contexts = contexts.withColumn("retained", coalesce("needed", "retained"))
        retained_contexts = materialize(contexts.filter("retained"))
        yield retained_contexts.select("context", "total", "log_backoff").toDF(
            "key", "count", "term"
        )
        continuations = lookup_join(
            level, retained_contexts.select("context", "log_backoff"), "context"
        )
        term = log10(prob / parent_prob) - col("log_backoff")
        yield continuations.select("key", "count", term.alias("term"))


def _deterministic_sum(values: Column) -> Column:
    """Sum in fixed-point arithmetic so that threshold checks do not depend on row order."""
    return F.sum(rint(values / _MASS_UNIT).cast("long")) * _MASS_UNIT
