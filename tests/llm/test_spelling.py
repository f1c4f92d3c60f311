"""Test spelling groups against a pairwise reference. All words and misspellings are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tallyfold.llm.spelling import group_spelling_variants, extract_words
from tallyfold.llm.trie_frontier import find_one_edit_pairs
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words_of
from tests.support import to_multiset, make_df, listed


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_groups(counts, ratio=10):
    """Yield the expected spelling group row for each word.

    Words one edit apart share a symmetric-delete key, so only those candidates are compared.
    """
    deletion_index = defaultdict(set)
    neighbors = {word: set() for word in counts}
    corrections = {}
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[hash(word[:i] + word[i + 1 :])].add(word)
    for candidates in deletion_index.values():
        for word in candidates:
            neighbors[word] |= {
                other for other in candidates - {word} if is_one_edit_apart(word, other)
            }
    for word, word_neighbors in neighbors.items():
        best = min(
            word_neighbors, key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            best if best and counts[best] >= ratio * counts[word] else None
        )
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, correction, root, counts[word], len(neighbors[word]), counts.get(
            correction
        )


def uses(spark, counts):
    colliding_columns = dict.fromkeys(
        ["n", "trie", "node", "level", "form", "top"], lit("mine")
    )
    rows = [(word,) for word in Counter(counts).elements()]
    return make_df(spark, "word string", rows).withColumns(colliding_columns)


def generate_spelling_variants(rng, word, size, alphabet):
    """Return ``word`` and random variants a few edits away from it."""
    words = [word]
    while len(words) < size:
        base = rng.choice(words)
        position = rng.randrange(len(base) + 1)
        words.append(
            base[:position]
            + rng.choice(["", *alphabet])
            + base[position + rng.randrange(2) :]
        )
    return set(words) - {""}


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_trie_traversal_finds_each_one_edit_pair_once(spark, no_broadcast, levels):
    rng, alphabet = random.Random(levels), "abé𐌰"
    seeds = [
        "".join(rng.choices(alphabet, k=size))
        for size in (1, 2, 3, 5, 7, 8, 16, 17, 45)
    ]
    words = set().union(
        *(
            generate_spelling_variants(rng, seed, 70, alphabet)
            for seed in [*seeds, "a" * 9]
        )
    )
    ranks = {
        word: rank
        for rank, word in enumerate(sorted(words, key=lambda w: (-len(w), w)))
    }
    expected_pairs = [
        (a, ranks[a], b, ranks[b])
        for a, b in combinations(ranks, 2)
        if is_one_edit_apart(a, b)
    ]
    assert len(expected_pairs) > len(words)
    pairs_df = find_one_edit_pairs(
        make_df(spark, "word string, n long", ranks.items()), levels
    )
    assert to_multiset(pairs_df) == to_multiset(expected_pairs)


def test_spelling_groups_match_reference(spark):
    rng, long_word = random.Random(4), "xy" * 10_000
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 200])
        for word in generate_spelling_variants(rng, "banana", 400, "abn")
    }
    counts |= {
        "believe": 2000,
        "beleeve": 200,
        "beleevee": 20,
        "beleeveeé": 2,
        "belleve": 201,
    }
    counts |= {
        "tiedaaa": 2,
        "tiedaab": 20,
        "tiedaac": 20,
        long_word: 20,
        long_word[1:]: 2,
        "": 2,
    }
    eligible_counts = {
        word: n for word, n in counts.items() if len(word) >= 7 and n >= 2
    }
    actual_rows = to_multiset(group_spelling_variants(uses(spark, counts | {None: 2})))
    assert actual_rows == to_multiset(reference_groups(eligible_counts))
    assert ("beleeveeé", "beleevee", "believe", 2, 1, 20) in actual_rows
    assert ("belleve", None, "belleve", 201, 2, None) in actual_rows
    assert ("tiedaaa", "tiedaab", "tiedaab", 2, 2, 20) in actual_rows
    assert (long_word[1:], long_word, long_word, 2, 1, 20) in actual_rows


def test_extract_words_keeps_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉCOLIER naïveté, don't×stop_Āstop x2y"),
        (2, "Twice"),
        (2, "Twice"),
    ]
    pattern = "[a-zÀ-ÿ]{3,}"
    expected_rows = [
        (doc_id, word) for doc_id, text in rows for word in words_of(text, pattern)
    ]
    assert (1, "Écolier") in expected_rows
    assert to_multiset(
        extract_words(documents(spark, rows), min_length=3)
    ) == to_multiset(expected_rows)


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert listed(group_spelling_variants(extract_words(documents(spark, []), 7))) == []
    with pytest.raises(ValueError, match="ratio"):
        group_spelling_variants(uses(spark, {}), ratio=1)
