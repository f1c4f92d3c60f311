"""Builds a double-array trie from a sorted shard of conversations and emits its nodes as rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from tallyfold.llm.double_array import ROOT, DoubleArrayTrie

# Size of the digest that identifies a turn. A path is the concatenation of its turn digests.
TURN_DIGEST_BYTES = 16
NODE_SCHEMA = (
    "shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "tokens long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


def shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Yield ordered shards of whole conversations, each about ``shard_turns`` plus one conversation."""
    pending, total_size = [], 0
    for batch in batches:
        cumulative_sizes = total_size + np.cumsum(
            pc.list_value_length(batch["tokens"]).to_numpy() + 1
        )
        split_points = (
            np.flatnonzero(
                np.diff(
                    cumulative_sizes // shard_turns, prepend=total_size // shard_turns
                )
            )
            + 1
        )
        for start, end in pairwise([0, *split_points, None]):
            pending.append(batch[start:end])
            if end is not None:
                yield pa.concat_batches(pending)
                pending = []
        total_size = cumulative_sizes[-1]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def build_shard_nodes(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build the ``NODE_SCHEMA`` rows of one shard's trie, with counts local to that shard.

    ``shard`` has ``place``, ``conv_id``, ``path`` and ``tokens``, sorted by path and id. Only
    nodes on its first or last path can also occur in another shard, so only those get a ``key``.
    """
    conv_ids = shard["conv_id"].to_numpy()
    lengths = pc.list_value_length(shard["tokens"]).to_numpy().astype(np.int64)
    turn_depths = concat_ranges(np.ones(len(lengths), np.int64), lengths)
    paths = shard["path"].to_pylist()
    trie, visited, final_states = _build_trie_states(
        b"".join(paths), lengths, turn_depths
    )

    # Each conversation also visits the root, at depth 0.
    visited = np.concatenate([visited, np.full(len(lengths), ROOT)])
    n_slots, parent = len(trie.check), trie.check
    n_convs = np.bincount(visited, minlength=n_slots)
    min_conv_ids = np.full(n_slots, conv_ids.max())
    np.minimum.at(
        min_conv_ids, visited, np.concatenate([np.repeat(conv_ids, lengths), conv_ids])
    )
    node_depths, tokens = np.zeros((2, n_slots), np.int64)
    node_depths[visited[: len(turn_depths)]] = turn_depths
    tokens[visited[: len(turn_depths)]] = pc.list_flatten(shard["tokens"]).to_numpy()

    nodes = np.flatnonzero(n_convs)
    n_children = np.bincount(parent[nodes[1:]], minlength=n_slots)
    n_leaves = (n_children == 0).astype(np.int64)
    saved_tokens = (n_convs - 1) * tokens
    for level_nodes in reversed(_group_by_depth(nodes[1:], node_depths[nodes[1:]])):
        np.add.at(n_leaves, parent[level_nodes], n_leaves[level_nodes])
        np.add.at(saved_tokens, parent[level_nodes], saved_tokens[level_nodes])

    keys = np.full(n_slots, None)
    offsets = lengths_to_offsets(lengths)
    for boundary_row in (0, len(paths) - 1):
        states = [ROOT, *visited[offsets[boundary_row] : offsets[boundary_row + 1]]]
        for state, key in zip(
            states, _iter_prefix_keys(paths[boundary_row]), strict=True
        ):
            keys[state] = key
    ending_conv_ids = conv_ids[np.argsort(final_states, kind="stable")]
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard["place"][0].as_py()),
            "key": pa.array(keys[nodes], pa.binary()),
            "parent_key": pa.array(
                keys[parent[nodes]], pa.binary(), mask=nodes == ROOT
            ),
            "conv_id": min_conv_ids[nodes],
            "depth": node_depths[nodes],
            "parent_conv_id": pa.array(min_conv_ids[parent[nodes]], mask=nodes == ROOT),
            "tokens": tokens[nodes],
            "n_convs": n_convs[nodes],
            "n_children": n_children[nodes],
            "n_leaves": n_leaves[nodes],
            "saved_tokens": saved_tokens[nodes],
            "ends": to_list_array(
                ending_conv_ids, np.bincount(final_states, minlength=n_slots)[nodes]
            ),
        }
    )


def _build_trie_states(
    path_bytes: bytes, lengths: np.ndarray, depths: np.ndarray
) -> tuple[DoubleArrayTrie, np.ndarray, np.ndarray]:
    """Return the trie, the state after each turn, and the final state of each conversation."""
    trie = DoubleArrayTrie()
    visited = np.empty(len(depths), np.int64)
    states = np.full(len(lengths), ROOT)
    conv_indices = np.repeat(np.arange(len(lengths)), lengths)
    # Dictionary-encode the turns in level order, so that siblings mostly get adjacent ids.
    order = np.argsort(depths, kind="stable")
    labels = np.empty(len(depths), np.int64)
    digests = pa.Array.from_buffers(
        pa.binary(TURN_DIGEST_BYTES), len(depths), [None, pa.py_buffer(path_bytes)]
    )
    labels[order] = digests.take(order).dictionary_encode().indices.to_numpy()
    for level_turns in _group_by_depth(np.arange(len(depths)), depths):
        active_convs = conv_indices[level_turns]
        trie.branch(states[active_convs], labels[level_turns])
        visited[level_turns] = states[active_convs] = trie.step(
            states[active_convs], labels[level_turns]
        )
    return trie, visited, states


def _group_by_depth(items: np.ndarray, depths: np.ndarray) -> list[np.ndarray]:
    """Split ``items`` into one array per depth, in ascending order from depth 1."""
    end_offsets = np.cumsum(np.bincount(depths, minlength=1)[1:])
    return np.split(items[np.argsort(depths, kind="stable")], end_offsets)[:-1]


def _iter_prefix_keys(path: bytes) -> Iterator[bytes]:
    """Yield a hash key, stable across shards, for each prefix of ``path`` from the empty one on."""
    digest = hashlib.blake2b(digest_size=TURN_DIGEST_BYTES)
    yield digest.digest()
    for start in range(0, len(path), TURN_DIGEST_BYTES):
        digest.update(path[start : start + TURN_DIGEST_BYTES])
        yield digest.digest()
