"""Test source targets against iterative reallocation, and positions against schedule integrals."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from tallyfold.llm.curriculum import (
    MixConfig,
    per_source_scheduler,
    plan_mix,
    source_mixing_query,
    build_training_order,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import to_multiset, listed, get_physical_plan


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, remaining_budget = (
        dict(zip(names, cycle([5, 2, 1]))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name], remaining_budget = (
                2 * sizes[name],
                remaining_budget - 2 * sizes[name],
            )
            del weights[name]


def test_sources_meet_targets_regardless_of_partitioning(spark, no_broadcast, tmp_path):
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["B", "a", "", "é", "￿", "𐌰", None]
    rows = [
        (n, generate_text(rng, rng.randrange(3000)), rng.choice(sources))
        for n in range(400)
    ]
    rows += [
        (500, None, "silent"),
        (501, "tiny", "A"),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    results = []
    for num_partitions in (1, 5):
        corpus_dir = tmp_path / str(num_partitions)
        documents(spark, rows).repartition(num_partitions).write.parquet(
            str(corpus_dir / "documents.parquet")
        )
        results.append(listed(source_mixing_query(spark, str(corpus_dir))))
    assert to_multiset(results[0]) == to_multiset(results[1])
    assert to_multiset(row[:2] for row in results[0]) == to_multiset(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )

    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    sampled_by_source = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)
    for doc_id, doc_size, source_size, target, sampled_words, *_ in results[0]:
        source = source_by_id[doc_id]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= sampled_words <= 2 * doc_size
        sampled_by_source[source] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_training_order_follows_source_schedules(spark):
    schedules = {
        "rising": (0, 4),
        "falling": (2, 0),
        "paused": (3, 0, 0, 3),
        None: (1, 1),
    }
    rows = [
        (n, "ten words " * 5, source)
        for n, source in enumerate([*schedules, "unused"] * 300)
    ]
    ordered_df = build_training_order(
        documents(spark, rows), MixConfig(per_source_scheduler(schedules), budget=0.8)
    )
    ordered_pdf = ordered_df.toArrow().to_pandas()
    assert ordered_pdf.position.is_monotonic_increasing
    assert ordered_pdf.taken.sum() == 12_000
    assert set(ordered_pdf.key) == {"mine"}

    for progress in (0.1, 0.4, 0.6, 0.9, 1.0):
        prefix_pdf = ordered_pdf[ordered_pdf.position <= progress]
        times = np.linspace(0, progress, 1000)
        for source, schedule in schedules.items():
            weights = np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
            source_mask = (
                prefix_pdf.source.isna()
                if source is None
                else prefix_pdf.source == source
            )
            expected_words = 2400 * np.trapezoid(weights, times)
            assert prefix_pdf.taken[source_mask].sum() == pytest.approx(
                expected_words, abs=6
            )


def test_each_duplicate_row_appears_once_per_epoch(spark, no_broadcast):
    ordered_df = build_training_order(
        documents(spark, EDGE_CASE_ROWS), MixConfig(budget=10, max_epochs=3)
    )
    assert get_physical_plan(ordered_df).count("Exchange") == 3
    expected = [
        (doc_id, text, epoch)
        for doc_id, text in EDGE_CASE_ROWS
        if words_of(text)
        for epoch in range(3)
    ]
    assert to_multiset(ordered_df.select("doc_id", "text", "epoch")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "wordless"])
def test_handles_corpus_without_words(spark, rows):
    expected = [(doc_id, None, 0, 0, 0.0, []) for doc_id, _ in rows]
    assert sorted(listed(plan_mix(documents(spark, rows)))) == expected


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        per_source_scheduler({"web": (1, -1)})
