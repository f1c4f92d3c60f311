"""Test closed syncmers against their definition and the guarantees it implies."""

import random
from collections import defaultdict
from itertools import product

import pytest
import xxhash

from tallyfold.llm.syncmers import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    align_documents,
    fingerprint_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, make_df, listed, get_physical_plan


def spark_hash(tokens):
    value = 42
    for token in tokens:
        value = xxhash.xxh64_intdigest(token, value)
    return value - (value >> 63 << 64)


def closed_syncmer_positions(tokens, k, s):
    for start in range(len(tokens) - k + 1):
        smer_hashes = [
            spark_hash(tokens[pos : pos + s]) for pos in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield start


@pytest.mark.parametrize(
    ("scheme", "split"),
    [(SyncmerConfig(), str.split), (SyncmerConfig(12, 5, CHARACTER_PATTERN), list)],
)
def test_anchors_match_closed_syncmer_definition(spark, scheme, split):
    rng = random.Random(2)
    texts = [generate_text(rng, size, 4) + " é𐌰" for size in (0, 4, 5, 40, 300)]
    fingerprints_df = fingerprint_documents(
        documents(spark, enumerate(texts)), scheme=scheme
    )
    kmer_hashes = {}
    for text, anchors in listed(fingerprints_df.select("text", "anchors")):
        tokens = split(text)
        anchor_hashes = {a["position"]: a["hash"] for a in anchors}
        anchor_hashes = {
            pos: value
            for pos, value in anchor_hashes.items()
            if 0 <= pos <= len(tokens) - scheme.k
        }
        assert list(anchor_hashes) == list(
            closed_syncmer_positions(tokens, scheme.k, scheme.s)
        )
        assert all(
            b - a <= scheme.k - scheme.s
            for a, b in zip(anchor_hashes, list(anchor_hashes)[1:])
        )
        for pos, value in anchor_hashes.items():
            assert (
                kmer_hashes.setdefault(tuple(tokens[pos : pos + scheme.k]), value)
                == value
            )
    assert len(set(kmer_hashes.values())) == len(kmer_hashes)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(4)
    prefix = generate_text(rng, 600)
    suffix = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    pairs = [
        (f"{prefix} {suffix}", f"{prefix}\n{suffix}"),
        (f"{prefix} {suffix}", f"{prefix} {other_text}"),
        (prefix, other_text),
        (None, " "),
        (None, "word"),
        (
            "昨日は雨が降ったので家で本を読みました",
            "昨日は雨が降ったので家で本を書きました",
        ),
    ]
    similarity_df = fingerprint_documents(
        make_df(spark, "text string, b string", pairs), {"other": "b"}
    )
    assert "Python" not in get_physical_plan(similarity_df)
    *scores, japanese_score = similarity_df.toArrow()["near_other"].to_pylist()
    assert scores == [1, pytest.approx(0.6, abs=0.05), 0, 1, 0]
    assert 0.3 < japanese_score < 1


def test_alignment_finds_offset_of_shifted_passage(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 100)
    rows = [
        (1, f"{generate_text(rng, 10)} {passage} end"),
        (2, f"{generate_text(rng, 47)} {passage}"),
        (3, "x"),
    ]
    pairs_df = make_df(
        spark, "left_id long, right_id long", [(1, 2), (1, 2), (1, 3), (None, 2)]
    )
    [(left_id, right_id, shift, _, first_pos, last_pos)] = listed(
        align_documents(pairs_df, fingerprint_documents(documents(spark, rows)))
    )
    assert (left_id, right_id, shift) == (1, 2, 37)
    assert 10 <= first_pos <= 13 and 101 <= last_pos <= 104


def test_alignment_matches_every_occurrence_of_a_repeated_anchor(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 100)
    repeated_text = (
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 30)} {passage}"
    )
    rows = [(1, passage + " la" * 600), (2, repeated_text + " la" * 300)]
    fingerprints_df = fingerprint_documents(documents(spark, rows * 2))
    anchors = dict(listed(fingerprints_df.select("doc_id", "anchors")))
    positions_by_shift = defaultdict(list)
    for left, right in product(anchors[1], anchors[2]):
        if left["hash"] == right["hash"]:
            positions_by_shift[right["position"] - left["position"]].append(
                left["position"]
            )
    assert max(positions_by_shift[20][0], positions_by_shift[150][0]) < 4
    expected_rows = [
        (1, 2, shift, len(positions), min(positions), max(positions))
        for shift, positions in positions_by_shift.items()
    ]
    assert to_multiset(
        align_documents(
            make_df(spark, "left_id long, right_id long", [(1, 2)]), fingerprints_df
        )
    ) == to_multiset(expected_rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprints = listed(
        fingerprint_documents(documents(spark, EDGE_CASE_ROWS)).select(
            "text", "fingerprint"
        )
    )
    assert to_multiset(text for text, _ in fingerprints) == to_multiset(
        text for _, text in EDGE_CASE_ROWS
    )
    assert len(set(fingerprints)) == len(dict(fingerprints))
    assert all(
        bool(value) == bool(text and text.strip()) for text, value in fingerprints
    )
    empty_df = fingerprint_documents(documents(spark, []))
    pairs_df = make_df(spark, "left_id long, right_id long", [(1, 2), (None, 2)])
    assert (
        listed(empty_df)
        == listed(align_documents(pairs_df, empty_df))
        == listed(align_documents(pairs_df.limit(0), empty_df))
        == []
    )
