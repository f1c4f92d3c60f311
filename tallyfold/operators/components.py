"""Finds connected components of an undirected graph by iterative edge contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallyfold.operators.forest import resolve_ancestors
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize, materialize_and_clean_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with ``top``, the minimum id in its component, given edges (``a``, ``b``).

    The minimum node of each component is omitted. In each phase, every node links to its smallest
    lower-id neighbour, and the resulting trees are contracted into their roots. The number of
    nodes with an edge at least halves every two phases, regardless of path length.
    """
    return materialize_and_clean_up(_contract_edges, edges)


def _contract_edges(edges: DataFrame) -> DataFrame:
    phases = []
    while True:
        ordered = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(ordered.filter(col("a") < col("b")).distinct())
        if edges.isEmpty():
            break
        parent_links = edges.groupBy(col("b").alias("id")).agg(
            F.min("a").alias("parent_id")
        )
        phases.append(resolve_ancestors(materialize(parent_links)).tops())
        edges = _relabel(_relabel(edges, "a", phases[-1]), "b", phases[-1])
    # Each phase is smaller than the previous one, so propagate labels backwards from the last.
    labels = phases.pop() if phases else edges.toDF("id", "top")
    while phases:
        labels = labels.unionByName(_relabel(phases.pop(), "top", labels))
        if phases:
            labels = materialize(labels)
    return labels


def _relabel(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the root it was contracted into."""
    mapping = roots.select(col("id").alias(node_col), col("top").alias("_moved_to"))
    joined = lookup_join(df, mapping, node_col, "left")
    return joined.withColumn(node_col, coalesce("_moved_to", node_col)).drop(
        "_moved_to"
    )
