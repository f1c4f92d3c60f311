"""Test that the signature trees find exactly the same similar pairs as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyfold.llm import signature_trees, subtrees
from tallyfold.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_groups,
    jaccard_join,
    jaccard_join_query,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_sql,
    words_of,
)
from tests.support import to_multiset, listed


def brute_force_groups(rows, n, similarity):
    shingle_sets = [
        {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n, 0) + 1)
            if words
        }
        for words in (words_of(text) for _, text in rows)
    ]
    groups, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap * 100 >= round(similarity * 100) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([groups[a], groups[b]])
            groups = (
                [low if group == high else group for group in groups]
                if low < high
                else groups
            )
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), groups, degrees)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = generate_text(
            rng, rng.randrange(3), 50
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus(seed):
    """Generate a large near-duplicate group, an edit chain, exact duplicates, boilerplate and short texts."""
    rng = random.Random(seed)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 200)]
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(220)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts += edit_chain + [original.upper()] * 30
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randrange(1, 25), 2) for _ in range(120)]
    texts.append(apply_random_edits(rng, EDGE_CASE_ROWS[5][1], 300))
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("words", "similarity", "subtree_sets"), [(3, 0.9, 512), (5, 0.8, 12)]
)
def test_degrees_and_groups_match_brute_force(
    spark, monkeypatch, no_broadcast, words, similarity, subtree_sets
):
    monkeypatch.setattr(signature_trees, "SUBTREE_SETS", subtree_sets)
    rows = make_near_duplicate_corpus(words)
    joined_df = jaccard_join(documents(spark, rows), words, similarity)
    assert to_multiset(joined_df) == to_multiset(
        brute_force_groups(rows, words, similarity)
    )


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    tokens = [f"w{i}" for i in range(10)]
    canonical_rows = [
        (5, " ".join(tokens)),
        (8, " ".join([*tokens[:8], "other"]) + " x y"),
    ]
    duplicate_rows = [(6, " ".join(tokens[:8])), (7, " ".join(tokens).upper())]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, duplicate_rows + canonical_rows + EDGE_CASE_ROWS + [(9001, "")]
        ),
        words=1,
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(spark, [*canonical_rows, *set(EDGE_CASE_ROWS), (9001, "")])
    )


def test_skipping_connected_nodes_preserves_groups(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(signature_trees, "SUBTREE_SETS", 6)
    rows = make_near_duplicate_corpus(seed=1)
    groups = brute_force_groups(rows, 3, 0.9)
    canonical_rows = {
        row for row, (doc_id, _, group, _) in zip(rows, groups) if doc_id == group
    }
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), words=3, similarity=0.9
    )
    assert to_multiset(deduplicated_df) == to_multiset(documents(spark, canonical_rows))


@pytest.fixture
def compared(monkeypatch):
    """Record ``(pair count, subtree count)`` for each pass over the trees with multiple subtrees."""
    counts = []
    join_subtree_pairs = signature_trees._side_by_side

    def record_counts(pairs, subtrees):
        counts.append((pairs.count(), subtrees.count()))
        return join_subtree_pairs(pairs, subtrees)

    monkeypatch.setattr(signature_trees, "_side_by_side", record_counts)
    return counts


def test_comparisons_scale_linearly_with_near_duplicate_group_size(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(signature_trees, "SUBTREE_SETS", 10)
    original = generate_text(random.Random(2), 100)
    near_duplicates = [
        (doc_id, f"{original} visitor{doc_id}") for doc_id in range(2000)
    ]
    assert listed(
        drop_near_duplicates(documents(spark, near_duplicates)).select("doc_id")
    ) == [(0,)]
    # Each subtree is compared with itself and the next one. The traversal prunes all other pairs.
    assert compared == [(2 * 200, 200), (0, 200)]


def test_pages_sharing_only_a_template_are_pruned_above_subtree_level(spark, compared):
    template = generate_text(random.Random(3), 94)
    num_pages = 10 * signature_trees.SUBTREE_SETS
    # Two pages share 92 of 108 shingles, so they land in the same tree but fall below the threshold.
    rows = [
        (n, template + "".join(f" own{n}x{i}" for i in range(8)))
        for n in range(num_pages)
    ]
    rows[-1] = (num_pages - 1, f"{rows[0][1]} again")
    duplicates_df = find_jaccard_groups(documents(spark, rows), 3, 0.9).filter(
        "doc_id != component_id"
    )
    assert listed(duplicates_df) == [(num_pages - 1, 101, 0)]
    # Of the 55 subtree pairs, only those within or between the first and last subtrees remain.
    assert compared == [(2 * 10, 10), (3, 10)]


def test_traversal_prunes_dissimilar_groups_near_root(monkeypatch):
    shingle_sets = [np.arange(50) + 1000 * (i // 4) for i in range(1024)]
    sizes = np.full(len(shingle_sets), 50)
    comparison_counts = []
    count_common_bits = subtrees._common_bits
    leaves = subtrees._TreeLevel(
        subtrees._build_bitmaps(np.concatenate(shingle_sets), sizes), sizes, sizes
    )

    def record_comparisons(left, a, right, b):
        comparison_counts.append(len(a))
        return count_common_bits(left, a, right, b)

    monkeypatch.setattr(subtrees, "_common_bits", record_comparisons)
    a, b = subtrees._find_candidate_node_pairs(leaves, leaves, Fraction(9, 10))
    assert (a != b).sum() == 256 * 6
    assert sum(comparison_counts) < 4 * len(shingle_sets)


def test_handles_empty_input(spark):
    assert listed(jaccard_join(documents(spark, []))) == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        jaccard_join(documents(spark, []), similarity=0)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "jaccard_components")
    assert to_multiset(jaccard_join_query(spark, sample_dir)) == to_multiset(expected)
