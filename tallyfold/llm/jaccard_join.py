"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The distinct sets are partitioned into signature trees
(``shingles``), the trees are traversed to find links (``signature_trees``), and the links are merged
into connected components. The full list of pairs is never materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from tallyfold.functions.basics import fill_null
from tallyfold.llm.corpus import (
    document_key,
    deduplicate_by_key,
    read_table,
    anti_join_keys,
)
from tallyfold.llm.shingles import Shingler, assign_trees, fit_shingler, profile
from tallyfold.llm.sieve import approx_isin
from tallyfold.llm.signature_trees import (
    assign_subtrees,
    find_links,
    find_spanning_links,
    find_component_roots,
)
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

_LinkSearchFn = Callable[[DataFrame, Shingler, Fraction], DataFrame]


def jaccard_join(
    documents: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document row.

    A document's shingle set holds its distinct sequences of ``words`` words, or its whole text if
    that is shorter, with A-Z lowercased. Two documents are linked if their Jaccard similarity is at
    least ``similarity``; shingles are compared by 64-bit hashes. ``component_id`` is the smallest id
    in the connected component, and ``n_links`` counts the directly linked rows.

    Null, empty and blank texts are never linked. Neither are rows with a null id, whose component
    is null. Duplicate rows are linked like any identical texts, and an id reused for another text
    can merge the components of both texts. Extra columns are ignored. Time and memory per text are
    linear in its word count. Empty input produces an empty result.
    """
    return _join_by_key(documents, words, similarity, find_links).drop("key")


def find_jaccard_groups(
    documents: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the result of ``jaccard_join`` without ``n_links``.

    Counting links requires comparing every pair in a cluster of near-duplicates. Skipping the count
    keeps the work linear in the cluster size.
    """
    return _join_by_key(documents, words, similarity, find_spanning_links).drop(
        "key", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the smallest id in each component unchanged.

    Components are the same as in ``jaccard_join``. Links are not counted, so near-duplicates already
    known to be connected are not compared, and even very large clusters are cheap.
    """
    joined = _join_by_key(documents, words, similarity, find_spanning_links)
    linked = materialize(
        joined.filter("n_links > 0").select("key", "component_id").distinct()
    )
    canonical_keys = materialize(
        linked.groupBy("component_id").agg(F.min("key").alias("key"))
    )
    candidates = documents.filter(
        approx_isin(documents["doc_id"], canonical_keys.select("key.doc_id"))
    )
    canonical_docs = deduplicate_by_key(candidates, document_key(candidates)).join(
        canonical_keys, "key", "left_semi"
    )
    return anti_join_keys(documents, linked.select("key")).union(
        canonical_docs.select("document.*")
    )


def jaccard_join_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_jaccard_groups(
        read_table(spark, sf_dir, "documents"), words=3, similarity=0.9
    )


def _join_by_key(
    documents: DataFrame, words: int, similarity: float, search_fn: _LinkSearchFn
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and a similarity lies above 0 and up to 1"
        )
    documents = documents.select("doc_id", "text")
    shingler = fit_shingler(documents.select("text"), words)
    profile_col = profile(col("text"), shingler, threshold).alias("profile")
    keyed = documents.select(
        document_key(documents).alias("key"), "doc_id", profile_col
    )
    profiles = materialize(keyed.select("key", "doc_id", "profile.*"))

    is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
    shingle_sets = materialize(
        profiles.filter(is_linkable)
        .groupBy("digest", "size", "spare")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
        .withColumn("doc_id", col("key.doc_id"))
    )
    members = (
        shingle_sets.join(
            assign_trees(profiles.filter(is_linkable)), ["doc_id", "spare"]
        )
        .withColumn("tree", explode("trees"))
        .withColumn("earlier_trees", F.filter("trees", lambda tree: tree < col("tree")))
        .withColumn("group", lit(None).cast(shingle_sets.schema["doc_id"].dataType))
        .drop("trees", "spare")
    )
    leaves = materialize(_with_texts(materialize(assign_subtrees(members)), documents))
    components = materialize(
        _assign_components(
            shingle_sets, materialize(search_fn(leaves, shingler, threshold))
        )
    )

    doc_profiles = profiles.drop("prefix").withColumn(
        "digest", when(is_linkable, col("digest"))
    )
    return lookup_join(doc_profiles, components, "digest", "left").select(
        "key",
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        fill_null("n_links", 0).alias("n_links"),
    )


def _with_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each member to its text. Recomputing shingle sets is cheaper than storing them all."""
    candidates = documents.filter(approx_isin(col("doc_id"), members.select("doc_id")))
    texts = deduplicate_by_key(candidates, document_key(candidates)).select(
        "key", "document.text"
    )
    # Force a sort-merge join: Spark underestimates string sizes and could broadcast the texts.
    return members.join(texts.hint("merge"), "key").drop("key")


def _assign_components(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``component_id`` and ``n_links`` for each set with a duplicate or link."""
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
    joined = shingle_sets.join(link_counts, "digest", "left").join(
        find_component_roots(links), "doc_id", "left"
    )
    return joined.select(
        "digest",
        coalesce("root", "doc_id").alias("component_id"),
        (col("copies") - 1 + fill_null("links", 0)).alias("n_links"),
    ).filter(col("n_links") > 0)
