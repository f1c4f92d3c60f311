"""Test tokenization, hashing, counting and approximate membership against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyfold.llm import sieve, tally
from tallyfold.llm.batches import SLICE_BYTES, iter_slices
from tallyfold.llm.words import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    hash_ngrams,
    split_words,
)
from tests.llm.corpora import generate_text, words_of
from tests.support import to_multiset, make_df, listed

TEXTS = st.lists(
    st.none() | st.text("aAbé𐌰0 \n\x0b\x00,_", max_size=60), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [
        (WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["spaced", "alphanumeric"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_split_words_matches_regex(alphabet, pattern, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
    expected = [words_of(text, pattern) for text in texts]
    assert list(words.counts) == [len(tokens) for tokens in expected]
    assert words.strings(np.arange(len(words.starts))).to_pylist() == sum(expected, [])


@settings(deadline=None, database=None)
@given(texts=TEXTS, n=st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words = split_words(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    hashes, _ = hash_ngrams(words.hashes(), words.counts, n)
    ngrams = [
        tuple(tokens[start : start + n])
        for tokens in filter(None, map(words_of, texts))
        for start in range(max(len(tokens) - n, 0) + 1)
    ]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_word_hash_depends_on_every_byte():
    variants = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    }
    assert len(set(split_words(pa.array(variants), WHITESPACE_TABLE).hashes())) == len(
        variants
    )


def test_slices_cover_input_and_have_bounded_size():
    texts = pa.array([None, "x" * (3 * SLICE_BYTES), "", *["y" * 1000] * 2000])
    slices = list(iter_slices(texts))
    assert pa.concat_arrays(slices) == texts
    assert max(map(len, slices)) <= SLICE_BYTES // 1000 + 2


def test_key_counts_are_exact_across_flushes(spark, monkeypatch):
    monkeypatch.setattr(tally, "_KEYS_PER_FLUSH", 10)
    texts = [generate_text(random.Random(seed), 20_000, 40_000) for seed in range(12)]

    def extract_keys(batch):
        return split_words(batch, WHITESPACE_TABLE).hashes().view(np.int64)

    texts_df = make_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    counts = Counter(extract_keys(pa.array(texts)).tolist())
    expected = [(key, count) for key, count in counts.items() if count >= 6]
    assert to_multiset(
        tally.count_keys(texts_df, extract_keys, at_least=6)
    ) == to_multiset(expected)


@pytest.mark.parametrize(("cells", "most"), [(sieve.MAX_CELLS, 1010), (3, 20_000)])
def test_approx_isin_has_no_false_negatives(spark, monkeypatch, cells, most):
    monkeypatch.setattr(sieve, "MAX_CELLS", cells)
    matched_rows = listed(
        spark.range(20_000).filter(sieve.approx_isin(col("id"), spark.range(1000)))
    )
    assert {(key,) for key in range(1000)} <= set(matched_rows)
    assert len(matched_rows) <= most
