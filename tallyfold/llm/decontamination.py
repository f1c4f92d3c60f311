"""Detects benchmark contamination in training documents using winnowing.

Each sliding window of words is fingerprinted by the minimum hash of its k-grams. Adjacent windows
usually share a fingerprint, so each text has only a few, yet two texts that share a window are
guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Both sides are joined on
fingerprint, and each match is expanded into the windows it represents. The windows are compared
word for word, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    zip_with,
)

from tallyfold.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_slices,
    concat_ranges,
    to_struct_array,
)
from tallyfold.llm.corpus import document_key, read_table, anti_join_keys
from tallyfold.llm.sieve import BloomFilter, build_bloom_filter
from tallyfold.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    rolling_hashes,
    split_words,
)
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

# An anchor is a fingerprint plus the passage covered by the consecutive windows that share it.
_WINNOWED_SCHEMA = """struct<n_words: long, anchors: array<
    struct<fingerprint: long, width: int, start: long, passage: array<string>>>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    kgram_size: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per document row.

    A word matches if it is in a sequence of ``window_size`` words that also occurs in an item of
    ``benchmark`` (``item_id``, ``text``); shorter items must match in full. ASCII case and
    punctuation are ignored. ``spans`` are the maximal runs of matched words, as zero-based word
    offsets ``start`` and ``end`` (exclusive). ``kgram_size`` affects only performance.

    Null and empty texts have no words and match nothing. Duplicate documents and those with a null
    id are each evaluated on their own text. ``item_ids`` is deduplicated; an item with a null id
    matches words but is not listed. Extra columns are ignored.
    """
    return _find_contamination_by_key(
        documents, benchmark, window_size, kgram_size
    ).drop("key")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    kgram_size: int = 5,
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, that have no ``find_contamination`` match."""
    contaminated = _find_contamination_by_key(
        documents, benchmark, window_size, kgram_size
    ).filter(col("n_hit") > 0)
    return anti_join_keys(documents, materialize(contaminated.select("key").distinct()))


def benchmark_decontamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which documents would leak benchmark items into training, and the overlap size."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _find_contamination_by_key(
    documents: DataFrame, benchmark: DataFrame, window_size: int, kgram_size: int
) -> DataFrame:
    if min(window_size, kgram_size) < 1:
        raise ValueError("a window and a k-gram need at least one word")
    item_anchors = materialize(
        _extract_item_anchors(benchmark, window_size, kgram_size)
    )
    winnowed_docs = materialize(_winnow_documents(documents, item_anchors, kgram_size))

    doc_anchors = winnowed_docs.select("key", inline("anchors"))
    candidates = lookup_join(
        doc_anchors,
        item_anchors.select("fingerprint").distinct(),
        "fingerprint",
        "left_semi",
    )
    item_windows = _extend(item_anchors, "item_id").drop("start", "width").distinct()
    matched_windows = lookup_join(
        _extend(candidates, "key"), item_windows, ["fingerprint", "words"]
    )

    positions = sequence("start", col("start") + col("width") - 1)
    doc_matches = matched_windows.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(array_distinct(flatten(collect_set(positions)))).alias("hit"),
    )
    joined = lookup_join(
        winnowed_docs.select("key", "n_words"), doc_matches, "key", "left"
    )
    joined = joined.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "hit")}
    )
    return joined.select(
        "key",
        "key.doc_id",
        "n_words",
        size("hit").cast("long").alias("n_hit"),
        "item_ids",
        _positions_to_spans(col("hit")).alias("spans"),
    )


def _extract_item_anchors(
    benchmark: DataFrame, window_size: int, kgram_size: int
) -> DataFrame:
    """Extract each benchmark item's anchors, capping the window size at the item's word count."""

    def winnow(texts: pa.Array) -> pa.Array:
        return _winnow(
            split_words(texts, ALPHANUMERIC_TABLE),
            range(1, window_size + 1),
            kgram_size,
            None,
        )

    winnowed = map_slices(winnow, col("text"), _WINNOWED_SCHEMA).alias("winnowed")
    anchors = benchmark.select("item_id", winnowed).select(
        "item_id", "winnowed.n_words", inline_outer("winnowed.anchors")
    )
    return anchors.filter(col("width") == least("n_words", lit(window_size))).drop(
        "n_words"
    )


def _winnow_documents(
    documents: DataFrame, item_anchors: DataFrame, kgram_size: int
) -> DataFrame:
    """Return ``key``, ``n_words`` and the ``anchors`` that pass the benchmark's Bloom filter."""
    widths = item_anchors.agg(collect_set("width")).first()[0] or [kgram_size]
    bloom_filter = build_bloom_filter(item_anchors.select("fingerprint"))

    def winnow(texts: pa.Array) -> pa.Array:
        return _winnow(
            split_words(texts, ALPHANUMERIC_TABLE), widths, kgram_size, bloom_filter
        )

    winnowed = map_slices(winnow, col("text"), _WINNOWED_SCHEMA).alias("winnowed")
    keyed = documents.select(document_key(documents).alias("key"), winnowed)
    return keyed.select("key", "winnowed.*")


def _winnow(
    words: TokenizedTexts,
    widths: Sequence[int],
    kgram_size: int,
    bloom_filter: BloomFilter | None,
) -> pa.Array:
    """Compute each text's word count and its anchors for every window width in ``widths``."""
    hashes = words.hashes()
    text_starts = lengths_to_offsets(words.counts)
    anchors, text_index_chunks = [], []
    for width in widths:
        fingerprint, start, end = _find_minimizers(
            hashes, words.counts, width, min(kgram_size, width)
        )
        if bloom_filter is not None:
            mask = bloom_filter.passes(fingerprint)
            fingerprint = fingerprint[mask]
            start = start[mask]
            end = end[mask]
        text_index_chunks.append(np.searchsorted(text_starts, start, side="right") - 1)
        anchors.append(
            to_struct_array(
                fingerprint=fingerprint.view(np.int64),
                width=np.full(len(start), width, np.int32),
                start=start - text_starts[text_index_chunks[-1]],
                passage=to_list_array(
                    words.strings(concat_ranges(start, end - start)), end - start
                ),
            )
        )
    text_indices = np.concatenate(text_index_chunks)
    sorted_anchors = pa.concat_arrays(anchors).take(
        np.argsort(text_indices, kind="stable")
    )
    anchor_counts = np.bincount(text_indices, minlength=len(words.counts))
    return to_struct_array(
        n_words=words.counts, anchors=to_list_array(sorted_anchors, anchor_counts)
    )


def _find_minimizers(
    hashes: np.ndarray, word_counts: np.ndarray, width: int, kgram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and word range of each run of windows with the same minimum k-gram hash."""
    kgram_hashes = rolling_hashes(hashes, kgram_size)
    min_hashes = kgram_hashes[: max(len(hashes) - width + 1, 0)].copy()
    for offset in range(1, width - kgram_size + 1):
        np.minimum(
            min_hashes, kgram_hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    starts = concat_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - width + 1, 0)
    )
    min_hashes = min_hashes[starts]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (min_hashes[1:] != min_hashes[:-1]) | (np.diff(starts) > 1) | (width == 1)
    )
    return (
        min_hashes[is_run_start],
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + width,
    )


def _extend(anchors: DataFrame, id_col: str) -> DataFrame:
    """Explode each anchor into one row per window, with its ``start`` and ``words``."""
    offsets = explode(sequence(lit(0), size("passage") - col("width")))
    return anchors.withColumn("step", offsets).select(
        id_col,
        "fingerprint",
        "width",
        (col("start") + col("step")).alias("start"),
        array_join(F.slice("passage", col("step") + 1, "width"), " ").alias("words"),
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous half-open ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
