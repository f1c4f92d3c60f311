"""Test that winnowing finds exactly the same matches as a brute-force scan of every window."""

import random

import pytest

from tallyfold.llm.decontamination import (
    benchmark_decontamination_query,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_sql,
    words_of,
)
from tests.support import to_multiset, make_df, listed

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = "one two three four five six seven eight nine ten eleven twelve"


def brute_force_contamination(text, items, window):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = words_of(item_text, WORD_PATTERN)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= ids
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        tuple(sorted(hit_positions)),
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1)])
def test_hits_match_brute_force(spark, window, gram):
    rng = random.Random(window)
    items = [
        (item_id, generate_text(rng, rng.randrange(5, 40), 3)) for item_id in range(25)
    ]
    items += [
        (30, "TWICE!"),
        (31, "without an"),
        (32, None),
        (33, "..."),
        (None, "école"),
    ]
    items += [
        (34, "la " * 15),
        (35, EDGE_CASE_ROWS[5][1][-200:]),
        (35, "İ K"),
        (None, "a row"),
        items[0],
    ]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(150), 3)) for doc_id in range(120)
    ]
    rows += [
        (200, "la " * 500),
        (201, "twice"),
        (202, "twice twice"),
        (202, "la"),
        *EDGE_CASE_ROWS,
    ]

    contamination_df = find_contamination(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, items), window, gram
    )
    actual = []
    for doc_id, n_words, n_hit, item_ids, spans in listed(contamination_df):
        assert all(
            left["end"] < right["start"] for left, right in zip(spans, spans[1:])
        )
        hit_positions = tuple(
            position for span in spans for position in range(span["start"], span["end"])
        )
        actual.append((doc_id, n_words, n_hit, tuple(item_ids), hit_positions))
    assert to_multiset(actual) == to_multiset(
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ]
    )


def test_drops_ten_word_overlap_and_keeps_nine_word_overlap(spark):
    contaminated_rows = [
        (1, "So: Two, THREE four\nfive six seven eight nine ten eleven?"),
        (None, QUESTION),
    ]
    clean_rows = [
        (2, "two three four five six seven eight nine ten"),
        (1, "same id"),
        *EDGE_CASE_ROWS,
    ]
    decontaminated_df = drop_contaminated(
        documents(spark, contaminated_rows + clean_rows),
        make_df(spark, ITEM_SCHEMA, [(7, QUESTION)]),
    )
    assert to_multiset(decontaminated_df) == to_multiset(documents(spark, clean_rows))


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert listed(result_df) == [(1, 12, 0, [], [])]
    assert (
        listed(
            find_contamination(
                documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "x")])
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, no_broadcast):
    result = benchmark_decontamination_query(spark, sample_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert to_multiset(result) == to_multiset(
        run_reference_sql(sample_dir, "benchmark_contamination")
    )
