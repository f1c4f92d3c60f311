"""Score texts by their probability under a suffix tree language model trained on the corpus.

Training adds one tree level per pass, counting the n-grams whose prefix and suffix were frequent
in the previous pass. The model size is unbounded, so it is fitted and stored as DataFrames. During
scoring, the most common n-grams are broadcast to avoid a shuffle, and the rest are joined.
Words and n-grams are keyed by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    shiftright,
    xxhash64,
)

from tallyfold.functions.basics import fill_null
from tallyfold.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_slices,
    concat_ranges,
    to_struct_array,
)
from tallyfold.llm.corpus import in_fold, read_table
from tallyfold.llm.sieve import build_bloom_filter
from tallyfold.llm.suffix_tree import (
    build_next_level,
    build_root_level,
    compute_log_prob_terms,
)
from tallyfold.llm.tally import hash_key_pairs, count_keys, count_key_pairs
from tallyfold.llm.words import WHITESPACE_TABLE, split_words
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_parallelism,
)
from tallyfold.session import rebind_to_session, with_shuffle_cleanup
from tallyfold.sources.scratch import materialize, materialize_and_clean_up

# Key of the end-of-text token, which also serves as the context of the first word.
_BOUNDARY_TOKEN = 0
_PSEUDOCOUNT = 0.5
# Scores are summed in fixed point, so they do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-36
# Contributions of each n-gram occurrence to ``n_known``, ``base_score`` and ``score``.
_WEIGHT_COLUMNS = ("known", "base", "term")
# Texts are scored in this many chunks, so only one chunk's n-grams are on disk at a time.
_SCORING_PARTS = 4
# Fraction of texts sampled to detect hot keys and mitigate join skew.
_SKEW_SAMPLE_FRACTION = 0.1
# Per-task size limit on rare n-grams for a shuffle hash join. Larger inputs use sort-merge.
_HASHED_BYTES_PER_TASK = 1 << 24


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Contexts have up to ``max_depth`` words; ``suffix_tree`` uses ``discount`` and ``min_gain``.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    N-grams whose count reaches ``broadcast_share`` of the training tokens are broadcast instead of
    joined (at most 1 / ``broadcast_share`` of each length). That setting does not affect scores.
    """

    max_depth: int = 3
    broadcast_share: float = 5e-7
    min_count: int = 4
    discount: float = 0.9
    min_gain: float = 2.0

    def __post_init__(self) -> None:
        if self.broadcast_share <= 0 or not 0 < self.discount < self.min_count:
            raise ValueError(
                "the share must be positive, and the discount between 0 and min_count"
            )


def score_texts(
    documents: DataFrame,
    held_out: Column | None = None,
    settings: SuffixTreeConfig = SuffixTreeConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, three token counts, ``base_score`` and ``score`` per row.

    Tokens are the words, with A-Z lower-cased, plus one end-of-text token. ``n_known`` of a text's
    ``n_tokens`` occur among the ``train_tokens`` of the rows where ``held_out`` is not true.
    ``score`` is the text's log10 probability under the full tree. ``base_score`` uses only the root
    (the unigram model), which adds a pseudocount of 0.5 to every known token and to one unknown.

    A null or empty text has only the end-of-text token. Rows are not deduplicated, ids are passed
    through, and other columns are ignored. Without training data, all scores are 0. Time and memory
    per text are linear in its word count, and empty input produces empty output.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    columns = "doc_id", is_held_out.alias("held_out"), "text"
    texts = with_shuffle_cleanup(documents.select(*columns))
    training = texts.where(~col("held_out")).select("text")

    vocabulary = materialize(count_keys(training, _hash_tokens))
    totals = vocabulary.agg(F.sum("count"), count("*")).first()
    train_tokens, distinct_tokens = (total or 0 for total in totals)
    root_total = train_tokens + _PSEUDOCOUNT * (distinct_tokens + 1)
    weights = materialize_and_clean_up(
        _learn_weights, training, vocabulary, root_total, settings
    )

    is_common = col("count") >= settings.broadcast_share * train_tokens
    common = weights.where(is_common)
    rare = weights.where(~is_common)
    common_sums = _sum_common_weights(common, rare, settings.max_depth + 1)
    chunk_id = pmod(xxhash64("doc_id"), lit(_SCORING_PARTS))
    chunks = (texts.where(chunk_id == i) for i in range(_SCORING_PARTS))
    sums = [
        materialize_and_clean_up(_sum_all_weights, chunk, common_sums, rare)
        for chunk in chunks
    ]
    scored = rebind_to_session(documents.sparkSession, reduce(DataFrame.union, sums))
    known, base, term = map(col, _WEIGHT_COLUMNS)
    oov_baseline = col("n_tokens") * math.log10(_PSEUDOCOUNT / root_total)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        known.cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (oov_baseline + base * _FIXED_POINT_UNIT).alias("base_score"),
        (oov_baseline + term * _FIXED_POINT_UNIT).alias("score"),
    )


def suffix_tree_scoring_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how typical each document is of the corpus, holding out a fifth from training."""
    return score_texts(read_table(spark, sf_dir, "documents"), held_out=in_fold(1, 5))


def _hash_tokens(texts: pa.Array) -> np.ndarray:
    end_tokens = np.full(len(texts), _BOUNDARY_TOKEN, np.uint64)
    return np.concatenate([split_words(texts, WHITESPACE_TABLE).hashes(), end_tokens])


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token keys, with boundary tokens around each text, and their positions in the text."""
    words = split_words(texts, WHITESPACE_TABLE)
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _BOUNDARY_TOKEN, np.uint64)
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    return tokens, concat_ranges(np.zeros(len(texts), np.int64), words.counts + 2)


def _iter_ngram_keys(tokens: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n from 1 to ``max_order``."""
    keys = tokens
    yield keys
    for _ in range(1, max_order):
        keys = hash_key_pairs(np.roll(keys, 1), tokens)
        yield keys


def _learn_weights(
    training: DataFrame,
    vocabulary: DataFrame,
    root_total: float,
    settings: SuffixTreeConfig,
) -> DataFrame:
    """Return the ``key``, ``count`` and weights of every word and every n-gram the tree uses."""
    smoothed_count = col("count") + _PSEUDOCOUNT
    frequent_words = vocabulary.where(col("count") >= settings.min_count)
    levels = [build_root_level(frequent_words, smoothed_count / root_total)]
    for depth in range(1, settings.max_depth + 1):
        levels.append(
            materialize_and_clean_up(
                _extend_ngrams, training, levels[-1], depth, settings
            )
        )

    # A word's weight is its log probability ratio against an out-of-vocabulary word.
    log_ratio = log10(smoothed_count / _PSEUDOCOUNT)
    terms = vocabulary.withColumns({"base": log_ratio, "term": log_ratio})
    for ngram_terms in compute_log_prob_terms(levels, settings.min_gain):
        terms = terms.unionByName(ngram_terms, allowMissingColumns=True)
    base, term = (
        rint(fill_null(name, 0.0) / _FIXED_POINT_UNIT).cast("long")
        for name in ("base", "term")
    )
    return terms.groupBy("key", "count").agg(
        count("base").alias("known"),
        F.sum(base).alias("base"),
        F.sum(term).alias("term"),
    )


def _extend_ngrams(
    training: DataFrame, shorter: DataFrame, depth: int, settings: SuffixTreeConfig
) -> DataFrame:
    """Return the frequent continuations of the ``depth``-word contexts in ``shorter``."""
    bloom_filter = build_bloom_filter(shorter.select("key"))

    def generate_candidates(texts: pa.Array) -> np.ndarray:
        tokens, positions = _encode_texts(texts)
        *_, keys = _iter_ngram_keys(tokens, depth)
        maybe_frequent = bloom_filter.passes(keys)
        ends = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, 1) & (positions >= depth)
        )
        return np.column_stack([keys[ends - 1], tokens[ends]])

    ngrams = materialize(
        count_key_pairs(training, generate_candidates, settings.min_count)
    )
    return build_next_level(
        ngrams.toDF("key", "context", "word", "count"), shorter, settings.discount
    )


def _sum_common_weights(common: DataFrame, rare: DataFrame, max_order: int) -> Column:
    """Return a per-text struct of ``n_tokens``, ``common`` sums and candidate ``rare`` keys."""
    table = common.select("key", *_WEIGHT_COLUMNS).toArrow()
    columns = [table[name].to_numpy().astype(np.float64) for name in _WEIGHT_COLUMNS]
    common_lookup = common.sparkSession.sparkContext.broadcast(
        (pd.Index(table["key"].to_numpy()), columns)
    )
    bloom_filter = build_bloom_filter(rare.select("key"))

    def sum_batch_weights(batch: pa.Array) -> pa.Array:
        index, weights = common_lookup.value
        tokens, positions = _encode_texts(batch)
        text_ids = np.cumsum(positions == 0) - 1
        sums = np.zeros((len(weights), len(batch)))
        ends = np.flatnonzero(positions)
        rare_keys = []
        rare_text_ids = []
        for depth, keys in enumerate(_iter_ngram_keys(tokens, max_order)):
            # N-grams must not cross text boundaries.
            ends = ends[positions[ends] >= depth]
            keys = keys[ends].view(np.int64)
            lookup_indices = index.get_indexer(keys)
            is_known = lookup_indices >= 0
            hit_indices = lookup_indices[is_known]
            hit_text_ids = text_ids[ends[is_known]]
            # Only unigrams have ``known`` and ``base`` weights; longer n-grams have just ``term``.
            for row in [-1] if depth else range(len(weights)):
                sums[row] += np.bincount(
                    hit_text_ids, weights[row][hit_indices], len(batch)
                )
            rare_candidates = np.flatnonzero(~is_known)
            rare_candidates = rare_candidates[
                bloom_filter.passes(keys[rare_candidates])
            ]
            rare_keys.append(keys[rare_candidates])
            rare_text_ids.append(text_ids[ends[rare_candidates]])
            # The tree contains every suffix of its n-grams, so unknown n-grams are not extended.
            is_known[rare_candidates] = True
            ends = ends[is_known]
        rare_keys = np.concatenate(rare_keys)
        rare_text_ids = np.concatenate(rare_text_ids)
        keys_by_text = rare_keys[np.argsort(rare_text_ids, kind="stable")]
        return to_struct_array(
            n_tokens=np.bincount(text_ids, minlength=len(batch)) - 1,
            **dict(zip(_WEIGHT_COLUMNS, sums)),
            rare=to_list_array(
                keys_by_text, np.bincount(rare_text_ids, minlength=len(batch))
            ),
        )

    result_schema = (
        "n_tokens long, known double, base double, term double, rare array<long>"
    )
    return map_slices(sum_batch_weights, col("text"), result_schema)


def _sum_all_weights(
    texts: DataFrame, common_sums: Column, rare: DataFrame
) -> DataFrame:
    """Return each text's total weights: ``common_sums`` plus the weights joined from ``rare``."""
    row_id = monotonically_increasing_id().alias("row")
    with_common_sums = texts.withColumn("added", common_sums)
    partial_sums = materialize(
        with_common_sums.select(row_id, "doc_id", "held_out", "added.*")
    )
    keys, sampled_keys = (
        df.select("row", explode("rare").alias("key"))
        for df in (partial_sums, partial_sums.sample(_SKEW_SAMPLE_FRACTION, seed=0))
    )
    fits_hash_join = estimate_size_bytes(
        rare
    ) <= _HASHED_BYTES_PER_TASK * get_shuffle_parallelism(rare)
    if fits_hash_join and not fits_broadcast(rare):
        rare = rare.hint("shuffle_hash")
    matches_by_row = lookup_join(keys, rare, "key", skewed_like=sampled_keys).groupBy(
        "row"
    )
    rare_sums = matches_by_row.agg(
        *(_overflow_safe_sum(name).alias(f"rare_{name}") for name in _WEIGHT_COLUMNS)
    )
    sums = (
        (col(name) + fill_null(f"rare_{name}", 0.0)).alias(name)
        for name in _WEIGHT_COLUMNS
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", *sums
    )


def _overflow_safe_sum(name: str) -> Column:
    """Sum the high and low 32 bits separately to avoid overflow. Faster than a decimal sum."""
    high = shiftright(name, 32)
    low = col(name).bitwiseAND(2**32 - 1)
    return F.sum(high) * 2.0**32 + F.sum(low)
