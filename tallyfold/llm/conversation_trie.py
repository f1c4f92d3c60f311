"""Builds a prefix trie of conversations to measure the tokens saved by prefix sharing.

Conversations are sorted by their turn digests and split into shards of bounded size. Each shard
covers a range of prefixes, so a large group of duplicates or of conversations with a common prefix
spans many shards. Each shard is loaded into a double-array trie and traversed, which finalizes most
nodes. The few nodes on shard boundaries are then merged across shards. No text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tallyfold.functions.basics import fill_null
from tallyfold.llm.trie_shards import (
    NODE_SCHEMA,
    TURN_DIGEST_BYTES,
    build_shard_nodes,
    shards,
)
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

_NODE_STAT_COLUMNS = [
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as per-shard nodes (``parts``) and merged boundary nodes (``borders``).

    A node is identified by ``depth`` and ``conv_id``, the smallest id of the conversations passing
    through it. That conversation's turns up to that depth are the node's text.
    """

    parts: DataFrame
    borders: DataFrame

    def nodes(self) -> DataFrame:
        """Return ``conv_id``, ``depth``, statistics and ``ends_sha256`` for each node.

        ``n_convs`` counts the conversations passing through the node. ``n_leaves`` and
        ``saved_tokens`` cover its subtree, including the node; each node saves
        ``tokens * (n_convs - 1)``. ``ends_sha256`` hashes the ids of the conversations that end at
        the node, sorted ascending and comma-separated.
        """
        interior = self.parts.filter(isnull("key"))
        interior = interior.withColumn(
            "ends_sha256", sha2(_join_with_commas("ends"), 256)
        )
        boundary = self.borders.join(
            _hash_boundary_ends(self.parts.filter(isnotnull("key"))), "key"
        )
        nodes = interior.select(*boundary.columns).unionByName(boundary)

        parents = self.borders.select("key", "conv_id").toDF(
            "parent_key", "parent_conv_id"
        )
        boundary_children = lookup_join(
            nodes.drop("parent_conv_id"), parents, "parent_key"
        )
        resolved = nodes.filter(isnull("parent_key")).unionByName(boundary_children)
        return resolved.select(
            "conv_id", "depth", *_NODE_STAT_COLUMNS, "ends_sha256", "tokens"
        )

    def endings(self) -> DataFrame:
        """Return each conversation (``member``) with its last node's ``conv_id`` and ``depth``."""
        members = self.parts.select(
            explode("ends").alias("member"), "conv_id", "depth", "key"
        )
        boundary_members = lookup_join(
            members.drop("conv_id"), self.borders.select("key", "conv_id"), "key"
        )
        return members.filter(isnull("key")).unionByName(boundary_members).drop("key")


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    turns_per_shard: int = 1 << 16,
) -> PrefixTrie:
    """Build a conversation trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are equal if role and text match, with nulls treated as empty strings. They are ordered by
    ``turn``, nulls first, with ties broken by role and then by digest. A duplicate row counts as an
    additional turn. ``tokens`` is the size of a turn and defaults to its text length in code points.
    ``conv_ids`` can list additional conversations, which have no turns and end at the root.

    Rows with a null ``conv_id`` and extra columns are ignored. Empty input produces no nodes, not
    even the root. Each text is hashed in a single pass. A conversation is held in one record of
    about 50 bytes per turn. Results do not depend on ``turns_per_shard``.
    """
    paths = _build_paths(turns, conv_ids, length("text") if tokens is None else tokens)
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(build_shard_nodes, shards(batches, turns_per_shard))

    indexed_paths = sorted_paths.withColumn("place", monotonically_increasing_id())
    shard_nodes = materialize(
        indexed_paths.mapInArrow(build_partition_nodes, NODE_SCHEMA)
    )
    return PrefixTrie(
        shard_nodes,
        materialize(_merge_boundary_nodes(shard_nodes.filter(isnotnull("key")))),
    )


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return ``conv_id``, ``path`` (concatenated turn digests) and per-turn ``tokens``."""
    role = fill_null("role", "")
    text = fill_null("text", "")
    content = concat_ws(":", length(role), role, text)
    digest = unhex(left(sha2(content, 256), lit(2 * TURN_DIGEST_BYTES))).alias("digest")
    step = struct(
        "turn", role, digest, fill_null(tokens, 0).cast("long").alias("tokens")
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    conversations = (
        steps.filter(isnotnull("conv_id"))
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    path = array_join(col("steps.digest").cast("array<string>"), "").cast("binary")
    return conversations.select("conv_id", path.alias("path"), "steps.tokens")


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate boundary nodes across shards, counting each descendant only in its last shard.

    The nodes that a shard shares with a later shard form a chain from the root. Each is charged for
    its tokens by its first conversation in the later shard, and cannot be a leaf in the current one.
    """
    in_later_shard = col("goes_on")
    deepest_first = Window.partitionBy("shard").orderBy(desc("depth"))
    chain_window = deepest_first.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def sum_over_chain(value: Column) -> Column:
        return when(
            in_later_shard, F.sum(when(in_later_shard, value)).over(chain_window)
        ).otherwise(0)

    last_shard = F.max("shard").over(Window.partitionBy("key"))
    corrections = {
        "n_children": -(sum_over_chain(lit(1)) > 1).cast("long"),
        "n_leaves": -sum_over_chain((col("n_children") == 0).cast("long")),
        "saved_tokens": sum_over_chain(col("tokens")),
    }
    return (
        partial_nodes.withColumn("goes_on", col("shard") < last_shard)
        .withColumns({name: col(name) + delta for name, delta in corrections.items()})
        .groupBy("key", "parent_key", "depth", "tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _NODE_STAT_COLUMNS[1:]),
        )
        .withColumn("parent_conv_id", lit(None).cast("long"))
    )


def _hash_boundary_ends(partial_nodes: DataFrame) -> DataFrame:
    """Return ``key`` and ``ends_sha256`` per boundary node, hashing ``ends`` shard by shard."""

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, node_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, chunk in enumerate(chunk for _, chunk in node_rows if chunk):
                digest.update(f"{',' if i else ''}{chunk}".encode())
            yield {"key": key, "ends_sha256": digest.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    id_chunks = partial_nodes.select(
        "key", "shard", _join_with_commas("ends").alias("run")
    )
    sorted_chunks = (
        id_chunks.repartition("key").sortWithinPartitions("key", "shard").drop("shard")
    )
    return sorted_chunks.mapInArrow(
        iter_digest_batches, "key binary, ends_sha256 string"
    )


def _join_with_commas(col_name: str) -> Column:
    return array_join(col(col_name).cast("array<string>"), ",")
