"""Groups rare spelling variants under much more frequent words at edit distance 1."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tallyfold.llm.trie_frontier import find_one_edit_pairs
from tallyfold.operators.forest import resolve_ancestors
from tallyfold.sources.scratch import materialize, materialize_and_clean_up

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"


def extract_words(
    documents: DataFrame, min_length: int, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z is lowercased. Null and empty texts produce no rows, and each text is scanned once
    regardless of length. Duplicate rows are kept, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letters}{{{min_length},}}+"), 0)
    raw_word = col("run")
    lowercased = when(
        raw_word.rlike("[A-Z]"), translate(raw_word, ascii_uppercase, ascii_lowercase)
    )
    exploded = documents.select("doc_id", explode(matches).alias("run"))
    return exploded.select("doc_id", lowercased.otherwise(raw_word).alias("word"))


def group_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word.

    ``occurrences`` has one row per occurrence of a ``word``. Only words with at least
    ``min_length`` code points and ``min_count`` occurrences are included. ``n`` is the word's count
    and ``n_near`` its number of neighbours at edit distance 1. The most frequent neighbour (ties go
    to the smallest) is the canonical ``form`` if it occurs at least ``ratio`` times as often;
    otherwise ``form`` is null. ``root`` is found by following ``form`` transitively.

    Null words, empty words and other columns are ignored, and empty input gives empty output. The
    number of joins does not depend on word length.
    """
    if ratio <= 1:
        raise ValueError(
            "the ratio must exceed 1, or two words could be each other's form"
        )
    word_counts = (
        occurrences.select("word")
        .filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    forms = materialize_and_clean_up(
        _choose_canonical_forms, word_counts.filter(col("n") >= min_count), ratio
    )
    edges = (
        forms.filter(isnotnull("form")).select("word", "form").toDF("id", "parent_id")
    )
    with_roots = forms.join(
        resolve_ancestors(edges).tops().toDF("word", "top"), "word", "left"
    )
    root = coalesce("top", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _choose_canonical_forms(counted: DataFrame, ratio: int) -> DataFrame:
    words = materialize(counted)
    pair_cols = ["word", "n", "other", "other_n"]
    swapped_cols = (
        col(old).alias(new)
        for old, new in zip(pair_cols[2:] + pair_cols[:2], pair_cols)
    )
    symmetric_pairs = find_one_edit_pairs(words).select(
        inline(array(struct(*pair_cols), struct(*swapped_cols)))
    )

    sort_key = struct((-col("other_n")).alias("rarity"), "other")
    best_candidate = F.min(when(col("other_n") >= ratio * col("n"), sort_key))
    return (
        symmetric_pairs.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            count("other").alias("n_near"),
            best_candidate["other"].alias("form"),
            (-best_candidate["rarity"]).alias("form_n"),
        )
    )
