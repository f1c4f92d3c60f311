"""Finds similar sets by running a similarity self-join on each signature tree.

Each node stores the bitwise OR of its sets' token bitmaps and their minimum and maximum size. These
give an upper bound on the overlap between the sets of two nodes, and node pairs that cannot reach
the threshold are pruned along with their descendants. A token is assigned a bit only if it can
contribute to an undiscovered link, so tokens unique to one set do not saturate the bitmaps.

A tree can hold any fraction of the corpus, so it is split into subtrees of bounded size. The levels
above them are DataFrames traversed with joins, and each remaining subtree pair is one small unit of
work for ``subtrees.link_members``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    every,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyfold.functions.basics import integer_divide
from tallyfold.llm.shingles import Shingler
from tallyfold.llm.subtrees import meets_jaccard_threshold, link_members
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import lookup_join
from tallyfold.operators.windows import Measure, with_running_aggregates
from tallyfold.sources.scratch import materialize, materialize_and_clean_up

SUBTREE_SETS = 512
_TOKENS_PER_SET = 256
_FANOUT = 8
_BITMAP_BITS = 1 << 16


def assign_subtrees(members: DataFrame) -> DataFrame:
    """Assign each member of a ``tree`` to a subtree, identified by ``node``.

    Members are ordered by ``group`` (where known), then by ``size``. ``is_tall`` flags trees with
    multiple subtrees. Single-member trees are dropped.
    """
    capacity = SUBTREE_SETS * _TOKENS_PER_SET
    weight = least(greatest("size", lit(_TOKENS_PER_SET)), lit(capacity))
    members = materialize(members)
    tree_stats = members.groupBy("tree").agg(
        count("*").alias("sets"), F.sum(weight).alias("weight")
    )
    multi_member_trees = tree_stats.filter(col("sets") > 1).select(
        "tree", col("weight") > capacity
    )
    order_cols = ["group", "size", "doc_id"]
    with_totals = with_running_aggregates(
        members, {"filled": Measure.sum(weight)}, order_cols, ["tree"]
    )
    with_nodes = with_totals.withColumn(
        "node", integer_divide(col("filled") - weight, lit(capacity))
    )
    assigned = lookup_join(
        with_nodes,
        multi_member_trees.toDF("tree", "is_tall"),
        "tree",
        skewed_like=members,
    )
    return assigned.drop("filled")


def find_links(leaves: DataFrame, shingler: Shingler, threshold: Fraction) -> DataFrame:
    """Run ``link_members`` over ``leaves``, the subtree-assigned members with their ``text``.

    Links between members of the same ``group`` may be skipped. A null group means unknown.
    """
    work_items = _collect_subtrees(leaves.filter(~col("is_tall"))).select(
        "members", size("members")
    )
    tall = leaves.filter("is_tall")
    if (max_node := tall.agg(F.max("node")).first()[0]) is not None:
        pairs = _find_candidate_subtree_pairs(
            _build_levels(tall, shingler, max_node), threshold
        )
        work_items = work_items.union(_side_by_side(pairs, _collect_subtrees(tall)))
    return _link_subtree_pairs(work_items, shingler, threshold)


def find_spanning_links(
    leaves: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Return rows with the same connectivity as ``find_links``, but without exact link counts.

    Adjacent subtrees are linked first, which merges a cluster of near-duplicates into one group.
    After reassignment that group fills its own nodes, and the traversal prunes pairs of them. The
    cost of such a cluster is therefore linear in its size rather than quadratic.
    """
    tall = leaves.filter("is_tall")
    if tall.isEmpty():
        return find_links(leaves, shingler, threshold)
    adjacent_links = materialize_and_clean_up(
        _link_adjacent_subtrees, tall, shingler, threshold
    )
    groups = adjacent_links.select("digest", col("root").alias("group"))
    members = tall.drop("group", "node", "is_tall", "text").join(
        groups, "digest", "left"
    )
    texts = tall.select("tree", "digest", "text").hint("merge")
    reassigned = materialize(assign_subtrees(members).join(texts, ["tree", "digest"]))
    short_tree_leaves = leaves.filter(~col("is_tall"))
    return adjacent_links.unionByName(
        find_links(short_tree_leaves.unionByName(reassigned), shingler, threshold)
    )


def _link_adjacent_subtrees(
    tall: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Return each member linked in its own or an adjacent subtree, with its component ``root``."""
    current_and_next = explode(array("node", col("node") + 1))
    pairs = tall.select(
        "tree", col("node").alias("a"), current_and_next.alias("b")
    ).distinct()
    links = materialize(
        _link_subtree_pairs(
            _side_by_side(pairs, _collect_subtrees(tall)), shingler, threshold
        )
    )
    linked_members = links.groupBy("digest", "doc_id").agg(
        F.max("links").alias("links")
    )
    with_roots = linked_members.join(find_component_roots(links), "doc_id", "left")
    return with_roots.withColumn("root", coalesce("root", "doc_id"))


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``root``, the smallest id in its connected component."""
    edges = links.select(col("doc_id").alias("a"), col("root").alias("b"))
    return connected_components(edges).toDF("doc_id", "root")


def _collect_subtrees(leaves: DataFrame) -> DataFrame:
    member = struct(
        "size", "doc_id", "digest", "copies", "group", "earlier_trees", "text"
    )
    grouped = leaves.repartition("tree", "node").groupBy("tree", "node")
    return grouped.agg(sort_array(collect_list(member)).alias("members"))


def _side_by_side(pairs: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Return the combined ``members`` of each subtree pair ``a``, ``b`` and the size of ``a``."""
    for side, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(subtrees.toDF("tree", side, name), ["tree", side])
    combined = when(col("a") == col("b"), col("left")).otherwise(
        concat("left", "right")
    )
    return pairs.select(combined.alias("members"), size("left"))


def _link_subtree_pairs(
    work_items: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row, left_count in zip(batch.column(0), batch.column(1).to_pylist()):
                token_sets = shingler.sets(row.values.field("text"))
                results.append(
                    link_members(row.values, token_sets, left_count, threshold)
                )
            yield pa.concat_batches(results)

    id_type = (
        work_items.schema["members"]
        .dataType.elementType["doc_id"]
        .dataType.simpleString()
    )
    return work_items.mapInArrow(
        link_batches, f"digest binary, doc_id {id_type}, root {id_type}, links long"
    )


def _build_levels(
    tall: DataFrame, shingler: Shingler, max_node: int
) -> list[DataFrame]:
    """Build the tree levels bottom-up, from the subtree roots to the children of each tree's root.

    Nodes with no shared tokens are omitted.
    """
    has_single_group = every(isnotnull("group")) & (F.min("group") == F.max("group"))
    group = when(has_single_group, F.min("group")).alias("group")
    sizes = tall.groupBy("tree", "node").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), group
    )
    bitmap_union = aggregate(
        collect_list("bitmap"),
        array_repeat(lit(0).cast("long"), _BITMAP_BITS // 64),
        lambda acc, bitmap: zip_with(acc, bitmap, lambda x, y: x.bitwiseOR(y)),
    )
    levels = [
        materialize(
            _build_signatures(_find_shared_tokens(tall, shingler)).join(
                sizes, ["tree", "node"]
            )
        )
    ]
    while max_node := max_node // _FANOUT:
        parent = integer_divide(col("node"), lit(_FANOUT)).alias("node")
        siblings = levels[-1].groupBy("tree", parent)
        parents = siblings.agg(
            bitmap_union.alias("bitmap"),
            F.max("collisions").alias("collisions"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            group,
        )
        levels.append(materialize(parents))
    return levels


def _find_shared_tokens(tall: DataFrame, shingler: Shingler) -> DataFrame:
    """Return ``tree``, ``node`` and ``token`` for tokens with multiple owners in their tree.

    An owner is a known group or an ungrouped set. Each subtree emits a token once, with the
    minimum and maximum hash of its owners.
    """

    def aggregate_token_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, node, texts, owners in zip(*batch.columns):
                token_sets = shingler.sets(texts.values)
                tokens = np.concatenate(token_sets).view(np.int64)
                owner = np.repeat(
                    owners.values.to_numpy(),
                    [len(token_set) for token_set in token_sets],
                )
                pairs = pa.table({"token": tokens, "owner": owner})
                by_token = pairs.group_by("token", use_threads=False)
                owner_ranges = by_token.aggregate([("owner", "min"), ("owner", "max")])
                for name, value in (("tree", tree), ("node", node)):
                    owner_ranges = owner_ranges.append_column(
                        name, pa.repeat(value, len(owner_ranges))
                    )
                yield from owner_ranges.to_batches()

    owners = transform(
        "members",
        lambda m: xxhash64(m["group"], when(m["group"].isNull(), m["digest"])),
    )
    subtrees = _collect_subtrees(tall).select(
        "tree", "node", "members.text", owners.alias("owners")
    )
    key_schema = subtrees.select("tree", "node").schema.toNullable().toDDL()
    output_schema = f"token long, owner_min long, owner_max long, {key_schema}"
    token_owners = materialize(
        subtrees.mapInArrow(aggregate_token_owners, output_schema)
    )
    is_shared = (F.min("owner_min") != F.max("owner_max")).alias("is_shared")
    shared_tokens = (
        token_owners.groupBy("tree", "token").agg(is_shared).filter("is_shared")
    )
    return lookup_join(
        token_owners.select("tree", "node", "token"),
        shared_tokens,
        ["tree", "token"],
        "left_semi",
    )


def _build_signatures(tokens: DataFrame) -> DataFrame:
    """Build each node's hashed ``bitmap`` and count the tokens lost to hash ``collisions``."""

    def pack_bitmaps(nodes: pa.Array) -> pa.Array:
        bit_vectors = (
            np.bincount(bits.values.to_numpy(), minlength=_BITMAP_BITS)
            for bits in nodes
        )
        return pa.array(
            [np.packbits(vector).view(np.int64) for vector in bit_vectors],
            pa.list_(pa.int64()),
        )

    bits = collect_set(pmod("token", lit(_BITMAP_BITS)).cast("int")).alias("bits")
    nodes = tokens.groupBy("tree", "node").agg(bits, count("*").alias("tokens"))
    return nodes.select(
        "tree",
        "node",
        arrow_udf(pack_bitmaps, "array<long>")("bits").alias("bitmap"),
        (col("tokens") - size("bits")).alias("collisions"),
    )


def _find_candidate_subtree_pairs(
    levels: list[DataFrame], threshold: Fraction
) -> DataFrame:
    """Return ``tree``, ``a`` and ``b`` for the subtree pairs that are not pruned at any level."""
    left, right = col("left"), col("right")
    shared_bit_counts = zip_with(
        left["bitmap"], right["bitmap"], lambda x, y: bit_count(x.bitwiseAND(y))
    )
    # Tokens lost to hash collisions could all be shared too, so include them in the upper bound.
    collision_allowance = least(left["collisions"], right["collisions"])
    max_shared_tokens = aggregate(
        shared_bit_counts, collision_allowance, lambda acc, x: acc + x
    )
    max_overlap = least(max_shared_tokens, left["largest"], right["largest"])
    is_same_group = (left["group"] == right["group"]).eqNullSafe(True)

    pairs = levels[-1].select("tree", lit(0).alias("a"), lit(0).alias("b")).distinct()
    for level in reversed(levels):
        nodes = level.select("tree", "node", struct("*"))
        for side in ("a", "b"):
            first_child = col(side).cast("long") * _FANOUT
            children = sequence(first_child, first_child + _FANOUT - 1)
            pairs = pairs.withColumn(side, explode(children))
        pairs = (
            pairs.filter(col("a") <= col("b"))
            .join(nodes.toDF("tree", "a", "left"), ["tree", "a"])
            .join(nodes.toDF("tree", "b", "right"), ["tree", "b"])
            .filter(
                ~is_same_group
                & meets_jaccard_threshold(
                    max_overlap, left["smallest"], right["smallest"], threshold
                )
            )
            .select("tree", "a", "b")
        )
    return pairs
