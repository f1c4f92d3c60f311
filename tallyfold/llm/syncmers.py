"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions alone.

A k-mer, a run of k tokens, is a closed syncmer if the smallest of the s-mers inside it is its first
or its last. That depends on nothing outside the k-mer, so a passage has the same anchors wherever
it is pasted, and an edit disturbs only the anchors that it touches. Any k - s consecutive k-mers
include an anchor, and about 2 in k - s + 1 are anchors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyfold.functions.basics import evaluate_once
from tallyfold.operators.sizing import get_shuffle_parallelism

# Thai to Myanmar, kana and ideographs: scripts without spaces, where each character is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{109F}\x{3040}-\x{9FFF}"
WORD_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."
# The positions of a much repeated anchor are matched block by block, spread over all tasks.
_BLOCK_POSITIONS = 256


@dataclass(frozen=True)
class SyncmerConfig:
    """The lengths of k-mers and s-mers, counted in the matches of the pattern ``token``."""

    k: int = 6
    s: int = 2
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("an s-mer must be shorter than a k-mer, and not empty")

    def anchors(self, text: Column) -> Column:
        """The ``hash`` and ``position`` of each closed syncmer of ``text``, in text order.

        Positions count tokens from 0. Blanks pad both ends and make the smallest s-mer, so even one
        token has anchors, the first at negative positions. A text without tokens has none.
        """
        k, s = self.k, self.s
        blanks = array_repeat(lit(""), s - 1)
        lowest = array_repeat(lit(-(2**63)), k - s)

        def hash_smers(tokens: Column) -> Column:
            starts = sequence(lit(0), size(tokens) - s)
            hashes = transform(
                starts, lambda at: xxhash64(*_get_at_offsets(tokens, at, range(s)))
            )
            return when(size(tokens) > 2 * (s - 1), concat(lowest, hashes, lowest))

        def select(smers: Column) -> Column:
            def is_closed(at: Column) -> Column:
                first, *inner, last = _get_at_offsets(smers, at, range(k - s + 1))
                return least(first, last) <= least(*inner, *[lit(2**63 - 1)] * 2)

            def anchor(at: Column) -> Column:
                covering = _get_at_offsets(smers, at, [*range(0, k - s, s), k - s])
                return struct(
                    xxhash64(*covering).alias("hash"), (at - k + 1).alias("position")
                )

            starts = sequence(lit(0), array_size(smers) - (k - s + 1))
            return coalesce(transform(F.filter(starts, is_closed), anchor), array())

        tokens = concat(blanks, regexp_extract_all(text, lit(self.token), 0), blanks)
        return evaluate_once(evaluate_once(tokens, hash_smers), select)


def fingerprint(anchors: Column) -> Column:
    """``anchors`` as text: ``position:hash`` for each, the hash in hex, separated by commas."""
    written = transform(
        anchors, lambda a: concat_ws(":", a["position"], F.hex(a["hash"]))
    )
    return array_join(written, ",")


def anchor_similarity(left: Column, right: Column) -> Column:
    """The share of the distinct anchors of two texts that both have; 1 if neither has any."""
    shared = size(array_intersect(left["hash"], right["hash"]))
    either = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(shared, either), lit(1.0))


def fingerprint_documents(
    documents: DataFrame,
    versions: Mapping[str, str] | None = None,
    scheme: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """``documents`` with the ``anchors`` and the ``fingerprint`` of each ``text``.

    ``versions`` maps names to further text columns. Each adds ``NAME_fingerprint``, and its
    likeness to ``text`` as ``near_NAME``. Equal texts have equal fingerprints, and those of null,
    empty and blank texts are empty. Each row is handled alone, and the new columns replace any old
    ones of their names.
    """
    versions = versions or {}
    others = {
        f"{name}_anchors": scheme.anchors(col(text)) for name, text in versions.items()
    }
    anchored = documents.withColumns({"anchors": scheme.anchors(col("text")), **others})
    added = {"fingerprint": fingerprint(col("anchors"))}
    for name, anchors in zip(versions, map(col, others)):
        added[f"{name}_fingerprint"] = fingerprint(anchors)
        added[f"near_{name}"] = anchor_similarity(col("anchors"), anchors)
    return anchored.withColumns(added).drop(*others)


def align_documents(pairs: DataFrame, fingerprinted: DataFrame) -> DataFrame:
    """Where the documents ``left_id`` and ``right_id`` of each pair have passages in common.

    Shared anchors are grouped by the ``shift`` from their left position to their right one.
    Each shift gives a row with its ``n_anchors`` and their ``first`` and ``last`` position on the
    left. Each occurrence of an anchor on the left is matched with each on the right, so a repeated
    passage gives a shift per occurrence. Pairs with nothing in common or with a null id give no
    row, and a repeated pair or document counts once.
    """
    positions = col("positions")
    starts = sequence(lit(1), size(positions), lit(_BLOCK_POSITIONS))
    blocks = transform(
        starts, lambda start: F.slice(positions, start, _BLOCK_POSITIONS)
    )
    places = (
        fingerprinted.select("doc_id", inline("anchors"))
        .groupBy("doc_id", "hash")
        .agg(sort_array(collect_set("position")).alias("positions"))
        .select("doc_id", "hash", explode(blocks))
    )
    matched = (
        pairs.select("left_id", "right_id")
        .distinct()
        .join(places.toDF("left_id", "hash", "lefts"), "left_id")
        .join(places.toDF("right_id", "hash", "rights"), ["right_id", "hash"])
        .repartition(
            get_shuffle_parallelism(pairs), "left_id", "right_id", "lefts", "rights"
        )
        .select("left_id", "right_id", "rights", explode("lefts").alias("left"))
        .select("left_id", "right_id", "left", explode("rights").alias("right"))
    )
    shift = (col("right") - col("left")).alias("shift")
    return matched.groupBy("left_id", "right_id", shift).agg(
        count("*").alias("n_anchors"),
        F.min("left").alias("first"),
        F.max("left").alias("last"),
    )


def _get_at_offsets(
    values: Column, start: Column, steps: range | list[int]
) -> list[Column]:
    return [values[start + step] if step else values[start] for step in steps]
