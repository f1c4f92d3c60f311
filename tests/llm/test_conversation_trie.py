"""Test the prefix trie against a dict-based reference, using synthetic chat turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, split

from tallyfold.llm.conversation_trie import build_prefix_trie
from tallyfold.llm.double_array import FREE_SLOT, ROOT, DoubleArrayTrie
from tests.support import to_multiset, make_df, listed, settings

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["path", "tokens", "step", "key", "depth", "place"], lit("mine")
    )
    return make_df(spark, TURN_SCHEMA, rows).withColumns(conflicting_columns)


def reference_nodes(conversations):
    """Yield the expected trie nodes for a mapping of conversation ID to ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, tokens = ids_by_prefix[node], len(node[-1][1]) if node else 0
        leaf_counts[node] = leaf_counts[node] or 1
        saved_tokens[node] += (len(ids) - 1) * tokens
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        stats = len(ids), child_counts[node], leaf_counts[node], saved_tokens[node]
        yield ids[0], len(node), parent, *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest(), tokens
        for totals, increment in (
            (child_counts, 1),
            (leaf_counts, leaf_counts[node]),
            (saved_tokens, saved_tokens[node]),
        ):
            totals[node[:-1]] += increment


def test_double_array_contains_exactly_the_inserted_edges():
    rng = np.random.default_rng(0)
    trie = DoubleArrayTrie()
    states, edges = np.full(3000, ROOT), {}
    for alphabet_size in (40, 3, 500, 2, 2):
        labels = rng.integers(alphabet_size, size=len(states))
        trie.branch(states, labels)
        children = trie.step(states, labels)
        edges |= dict(zip(zip(states, labels), children))
        states = children
    assert len(set(edges.values()) - {ROOT, FREE_SLOT}) == len(edges)
    assert len(trie.check) < 3 * len(edges)
    probes = (
        rng.choice([ROOT, *edges.values()], 50_000),
        rng.integers(600, size=50_000) % 45,
    )
    assert trie.step(*probes).tolist() == [
        edges.get(probe, FREE_SLOT) for probe in zip(*probes)
    ]


@pytest.mark.parametrize("turns_per_shard", [1, 37, 1 << 16])
def test_nodes_match_reference_for_any_shard_size(spark, turns_per_shard):
    rng = random.Random(turns_per_shard)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é𐌰 again"),
        ("use", "rhi"),
        ("", ""),
    ]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randrange(7))
        for conv_id in range(-50, 250)
    }
    conversations |= {
        conv_id: [messages[0], messages[2]] for conv_id in range(1000, 1200)
    }
    conversations |= {
        2**63 - 1: [messages[0]] * 300,
        5000: [messages[0]] * 200 + [("user", "z" * 100_000)],
    }
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids_df = make_df(spark, "conv_id long", [(conv_id,) for conv_id in conversations])

    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, no_coalesce_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        trie = build_prefix_trie(
            make_turns_df(spark, rows), ids_df, turns_per_shard=turns_per_shard
        )
        assert to_multiset(trie.nodes()) == to_multiset(reference_nodes(conversations))
    assert trie.parts.agg(F.max(size("ends"))).first()[0] <= turns_per_shard
    assert to_multiset(trie.endings()) == to_multiset(
        (
            conv_id,
            min(
                other_id
                for other_id in conversations
                if conversations[other_id][: len(turns)] == turns
            ),
            len(turns),
        )
        for conv_id, turns in conversations.items()
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, None, "b"),
        (1, None, "user", None),
        (2, 0, "user", ""),
        (2, 1, "", "b"),
    ]
    rows += [*[(3, 0, "user", "x")] * 2, (3, 0, "assistant", "y"), (None, 0, "a", "b")]
    shared_turns = [("user", ""), ("", "b")]
    tied_turns = [("assistant", "y"), ("user", "x"), ("user", "x")]
    expected = reference_nodes({1: shared_turns, 2: shared_turns, 3: tied_turns})
    assert to_multiset(
        build_prefix_trie(make_turns_df(spark, rows)).nodes()
    ) == to_multiset(expected)


def test_supports_custom_token_count_expression(spark):
    rows = [(conv_id, 0, "user", "one two three") for conv_id in range(3)]
    trie = build_prefix_trie(
        make_turns_df(spark, rows), tokens=size(split("text", " "))
    )
    assert to_multiset(trie.nodes().select("depth", "saved_tokens")) == to_multiset(
        [(0, 6), (1, 6)]
    )


def test_handles_empty_input(spark):
    assert listed(build_prefix_trie(make_turns_df(spark, [])).nodes()) == []
