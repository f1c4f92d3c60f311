"""Builds shingle sets and assigns them to trees so that any two similar sets share a tree.

A single signature tree over the whole corpus would prune nothing, because the bitmaps of its upper
nodes saturate. The corpus is therefore split into many trees by prefix filtering (Chaudhuri, Ganti
and Kaushik, 2006): under any fixed shingle ordering, the prefixes of two similar sets overlap.
Rare shingles sort first, so that boilerplate does not group unrelated sets. This blocking step
generates no pairs and has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, explode, sort_array

from tallyfold.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    map_slices,
    to_struct_array,
)
from tallyfold.llm.sieve import approx_isin
from tallyfold.llm.tally import count_keys
from tallyfold.llm.words import WHITESPACE_TABLE, hash_ngrams, split_words
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.sizing import estimate_size_bytes
from tallyfold.sources.scratch import materialize

# Shingles are counted in hash buckets (cells): about one per kilobyte of input, capped at 16 MB.
_MIN_CELL_BITS, _MAX_CELL_BITS = 16, 22


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted sets of 64-bit tokens, one per distinct shingle of ``words`` words.

    A token is the shingle's hash with its leading bits (the cell index) replaced by that cell's
    frequency rank, so tokens of frequent shingles sort last.
    """

    words: int
    cell_bits: int
    cell_ranks: Broadcast[np.ndarray]

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted token set of each text."""
        token_sets, low_bits = [], 64 - self.cell_bits
        for chunk in iter_slices(texts):
            hashes, counts = _hash_shingles(chunk, self.words)
            ranks = self.cell_ranks.value[hashes >> low_bits].astype(np.uint64)
            tokens = (ranks << low_bits) | (hashes & (2**low_bits - 1))
            token_sets += [
                _sorted_unique(tokens[start:end])
                for start, end in pairwise(lengths_to_offsets(counts))
            ]
        return token_sets


def fit_shingler(texts: DataFrame, shingle_size: int) -> Shingler:
    """Fit a shingler's token ordering to the shingle counts of the single-column ``texts``."""
    cell_bits = min(
        max(estimate_size_bytes(texts).bit_length() - 10, _MIN_CELL_BITS),
        _MAX_CELL_BITS,
    )
    cell_counts = count_keys(
        texts, lambda chunk: _hash_shingles(chunk, shingle_size)[0] >> (64 - cell_bits)
    ).toArrow()
    counts = np.zeros(1 << cell_bits, np.int64)
    counts[cell_counts["key"].to_numpy()] = cell_counts["count"].to_numpy()
    ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)
    return Shingler(
        shingle_size, cell_bits, texts.sparkSession.sparkContext.broadcast(ranks)
    )


def profile(text: Column, shingler: Shingler, threshold: Fraction) -> Column:
    """Return the ``size``, 128-bit ``digest`` and ``prefix`` of the shingle set of ``text``.

    The prefix is about 1.5 times the length that prefix filtering requires, so it shares more than
    ``spare`` tokens with the prefix of any set that meets the similarity threshold.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-size * threshold.numerator // threshold.denominator)

    def prefix_extension(size: np.ndarray) -> np.ndarray:
        rate = (1 - threshold) / 2
        return np.minimum(
            size * rate.numerator // rate.denominator + 2, min_overlap(size) - 1
        )

    def build_profiles(texts: pa.Array) -> pa.Array:
        token_sets = shingler.sets(texts)
        size = np.array([len(tokens) for tokens in token_sets])
        lengths = size - min_overlap(size) + 1 + prefix_extension(size)
        prefixes = np.concatenate(
            [tokens[:length] for tokens, length in zip(token_sets, lengths)]
        )
        return to_struct_array(
            size=size,
            digest=pa.array(map(xxhash.xxh3_128_digest, token_sets), pa.binary()),
            prefix=to_list_array(prefixes.view(np.int64), lengths),
            spare=prefix_extension(min_overlap(size)),
        )

    return map_slices(
        build_profiles, text, "size long, digest binary, prefix array<long>, spare long"
    )


def assign_trees(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``spare`` and sorted ``trees`` for materialized profiles that may match.

    Prefix tokens are counted exactly, and each set drops its ``spare`` most frequent ones. The set
    is assigned to a tree for each remaining token that it shares with another set. A tree's id is
    the smallest ``doc_id`` containing the token, so the many tokens of a near-duplicate cluster
    map to the same few trees.
    """
    prefix_tokens = profiles.select("doc_id", "spare", explode("prefix").alias("token"))
    token_counts = prefix_tokens.groupBy("token").agg(
        count("*").alias("holders"), F.min("doc_id").alias("tree")
    )
    shared_tokens = materialize(token_counts.filter(col("holders") > 1))
    candidate_tokens = prefix_tokens.filter(
        approx_isin(col("token"), shared_tokens.select("token"))
    )
    candidate_trees = lookup_join(
        candidate_tokens, shared_tokens, "token", skewed_like=prefix_tokens
    )
    frequency_window = Window.partitionBy("doc_id", "spare").orderBy(
        desc("holders"), "tree"
    )
    return (
        candidate_trees.repartition("doc_id")
        .groupBy("doc_id", "spare", "holders", "tree")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter(col("so_far") > col("spare"))
        .groupBy("doc_id", "spare")
        .agg(sort_array(collect_set("tree")).alias("trees"))
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE_TABLE)
    return hash_ngrams(words.hashes(), words.counts, shingle_size)


def _sorted_unique(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
