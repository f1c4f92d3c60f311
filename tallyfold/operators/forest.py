"""Traverses parent-child hierarchies by pointer doubling.

Each pass advances every node's pointer to its current ancestor's pointer, so a forest of depth d
takes about log2(d) joins instead of d. There is no depth limit, and missing parents and cycles are
reported rather than causing an infinite loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

ROOT = "root"
MISSING_PARENT = "missing_parent"
IN_CYCLE = "on_loop"
BELOW_CYCLE = "under_loop"


@dataclass(frozen=True)
class Forest:
    """The state of every node after each pass of ``resolve_ancestors``.

    After pass k, a node points to ``ancestor``, ``distance`` hops up: 2**k hops, unless its path
    terminated earlier for the reason in ``end``. ``lowest`` is the minimum id visited so far.
    """

    passes: Sequence[DataFrame]

    def tops(self) -> DataFrame:
        """Return ``id`` and ``top`` (the root or missing parent id) for each terminating path."""
        resolved = self.passes[-1].filter(col("end").isNotNull())
        return resolved.select("id", col("ancestor").alias("top"))

    def levels(self) -> DataFrame:
        """Return ``id`` and ``level`` for nodes reachable from a root. Roots have level 0."""
        reachable = self.passes[-1].filter(col("end") == ROOT)
        return reachable.select("id", col("distance").alias("level"))

    def ancestors(self) -> DataFrame:
        """Return the closure table of reachable nodes: ``id``, ``ancestor``, ``distance``, ``level``.

        Jumps are applied longest first, so each pair is generated once, from the binary digits of
        its distance, and the joins process no more rows in total than the result contains.
        """
        zero_distance = lit(0).cast("bigint")
        pairs = self.levels().withColumns(
            {"ancestor": col("id"), "distance": zero_distance}
        )
        for hops, jump in reversed(self._jumps()):
            extendable = pairs.filter(col("distance") + hops <= col("level"))
            extended = lookup_join(
                extendable, jump.withColumnRenamed("id", "ancestor"), "ancestor"
            ).select(
                "id",
                "level",
                col("target").alias("ancestor"),
                (col("distance") + hops).alias("distance"),
            )
            pairs = pairs.unionByName(materialize(extended) if hops > 1 else extended)
        return pairs

    def subtree_sums(self, values: DataFrame) -> DataFrame:
        """Sum the non-id columns of ``values`` over each reachable ``id`` and its descendants.

        Sums are rolled up along jumps of doubling length, so each step yields at most one row per
        node regardless of tree depth. Nodes with no value in their subtree are omitted.
        """
        value_cols = [name for name in values.columns if name != "id"]
        sums = values.join(self.levels(), "id", "left_semi")
        for _, jump in self._jumps():
            target_ids = explode(array_compact(array("id", "target")))
            propagated = sums.join(jump, "id", "left").select(
                target_ids.alias("id"), *value_cols
            )
            sums = propagated.groupBy("id").agg(
                *(F.sum(name).alias(name) for name in value_cols)
            )
        return sums

    def unreachable(self) -> DataFrame:
        """Return ``id``, ``reason`` and ``cause_id`` for nodes not reachable from any root.

        ``cause_id`` is the missing parent id, or the minimum id in the cycle the path leads to.
        """
        orphans = self.passes[-1].filter(col("end") == MISSING_PARENT)
        unresolved = self.passes[-1].filter(col("end").isNull())
        while not _has_converged(_find_cycle_candidates(unresolved)):
            unresolved = materialize(_double(unresolved))
        cycle_nodes = _find_cycle_candidates(unresolved).select(
            "id", col("lowest").alias("cause_id")
        )
        below_cycle = unresolved.join(
            cycle_nodes.select("id"), "id", "left_anti"
        ).select("id", "ancestor")
        below_cycle = lookup_join(
            below_cycle, cycle_nodes.withColumnRenamed("id", "ancestor"), "ancestor"
        )
        return (
            orphans.select(
                "id", col("end").alias("reason"), col("ancestor").alias("cause_id")
            )
            .union(cycle_nodes.select("id", lit(IN_CYCLE), "cause_id"))
            .union(below_cycle.select("id", lit(BELOW_CYCLE), "cause_id"))
        )

    def _jumps(self) -> list[tuple[int, DataFrame]]:
        """Return jump tables mapping each ``id`` to the ``target`` exactly 1, 2, 4, ... hops up."""
        return [
            (
                2**k,
                state.filter(isnull("end")).select(
                    "id", col("ancestor").alias("target")
                ),
            )
            for k, state in enumerate(self.passes[:-1])
        ]


def resolve_ancestors(nodes: DataFrame) -> Forest:
    """Resolve ancestors of ``nodes``, given a unique ``id`` and a ``parent_id`` (null for roots)."""
    is_root = col("parent_id").isNull()
    passes = [
        nodes.select(
            "id",
            coalesce("parent_id", "id").alias("ancestor"),
            (~is_root).cast("bigint").alias("distance"),
            when(is_root, ROOT).alias("end"),
            col("id").alias("lowest"),
        )
    ]
    while True:
        state = materialize(_double(passes[-1]))
        # This pass resolves paths up to ``max_distance``. Any longer path contains one that long.
        max_distance = 2 ** len(passes) - 1
        passes.append(state)
        if state.filter(
            col("end").isNotNull() & (col("distance") == max_distance)
        ).isEmpty():
            return Forest(passes)


def _double(state: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its current ancestor's pointer."""
    node_state = struct("ancestor", "distance", "end", "lowest")
    ancestor_states = state.select(
        col("id").alias("ancestor"), node_state.alias("above")
    )
    advanced = lookup_join(
        state.filter(col("end").isNull()), ancestor_states, "ancestor", "left"
    ).select(
        "id",
        coalesce("above.ancestor", "ancestor").alias("ancestor"),
        (col("distance") + coalesce("above.distance", lit(0))).alias("distance"),
        when(isnull("above"), MISSING_PARENT).otherwise(col("above.end")).alias("end"),
        least("lowest", "above.lowest").alias("lowest"),
    )
    return state.filter(col("end").isNotNull()).unionByName(advanced)


def _find_cycle_candidates(unresolved: DataFrame) -> DataFrame:
    """Return unresolved nodes that an unresolved node points to, a superset of the cycle nodes."""
    return unresolved.join(
        unresolved.select(col("ancestor").alias("id")).distinct(), "id", "left_semi"
    )


def _has_converged(candidates: DataFrame) -> bool:
    """Return whether the ancestor pointers only permute ``candidates`` and find no smaller id.

    If so, the candidates are exactly the cycle nodes, and each holds the minimum id of its cycle.
    """
    targets = candidates.select("ancestor", "lowest").distinct()
    return candidates.select("id", "lowest").subtract(targets).isEmpty()
