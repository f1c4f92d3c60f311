"""Finds word pairs at edit distance 1 by breadth-first traversal of tries stored as an edge table.

A search state holds a ``word``, the ``position`` consumed so far, the current ``node`` and the
number of ``edits`` used. Each level joins the frontier to the outgoing edges of its nodes. A state
follows the matching edge or uses its single edit to take another. States that reach a terminal
node with exactly one edit identify the neighbours.

Branching near the root would fan out over the whole alphabet. Three optimisations avoid this:

- One edit leaves half of the word unchanged, so each word is traversed forwards and backwards, and
  its first half must match exactly (Mihov and Schulz, 2004).
- Each word length has its own trie. Substitutions are found in the trie of the same length, and
  deletions in the next shorter one. An insertion is a deletion from the other word.
- Each edge stores a 64-bit sketch of the suffixes below it, which prunes most dead-end edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    when,
)

from tallyfold.functions.basics import integer_divide
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import materialize

# A trie is keyed by the length of its words, negated if the words are reversed. A node is keyed by
# its prefix.
_NODE_KEY_COLUMNS = ["trie", "node"]


def find_one_edit_pairs(words: DataFrame, levels: int = 8) -> DataFrame:
    """Return the distinct pairs that differ by one inserted, deleted or substituted code point.

    ``words`` holds distinct, non-empty ``word`` values with a number ``n``, and is scanned several
    times. The result has ``word`` and ``n`` of the longer word (on ties, the one that sorts first),
    then ``other`` and ``other_n``. An edge label is one character, or more if needed to fit a
    word's second half into ``levels`` edges, so ``levels`` neither limits word length nor affects
    the result.
    """
    word = col("word")
    word_length = length("word")
    forwards = struct(word, word_length.alias("trie"))
    backwards = struct(reverse(word).alias("word"), (-word_length).alias("trie"))
    trie_words = words.select(inline(array(forwards, backwards)), "n")
    edges = materialize(_build_edges(trie_words, levels), partition_by=["level"])

    initial_states = _build_initial_states(trie_words)
    first_level = _first_level(levels)
    frontier = initial_states.limit(0)
    for level in range(levels):
        frontier = frontier.unionByName(initial_states.filter(first_level == level))
        unedited_states = initial_states.withColumn(
            "node", left(word, _depth_at_level(lit(level), levels))
        )
        level_edges = edges.filter(col("level") == level).drop("level")
        frontier = _advance_states(
            lookup_join(
                frontier, level_edges, _NODE_KEY_COLUMNS, skewed_like=unedited_states
            )
        )
    return _extract_neighbour_pairs(frontier)


def _stem_length(trie: Column) -> Column:
    """Return the exact-match prefix length. A word's forward and backward stems never overlap."""
    word_length = F.abs(trie)
    return least(shiftright(word_length + (trie > 0).cast("int"), 1), word_length - 1)


def _first_level(levels: int) -> Column:
    """Return the starting level, which is later for short words so all traversals end together."""
    return greatest(levels - F.abs("trie") + _stem_length(col("trie")), lit(0))


def _depth_at_level(level: Column, levels: int) -> Column:
    """Return the prefix length of the source nodes of the edges at ``level``."""
    suffix_length = F.abs("trie") - _stem_length(col("trie"))
    first_level = _first_level(levels)
    consumed = integer_divide(
        suffix_length.cast("long") * (level - first_level), levels - first_level
    )
    return _stem_length(col("trie")) + consumed.cast("int")


def _build_edges(trie_words: DataFrame, levels: int) -> DataFrame:
    """Build one row per edge with its ``shared`` flag, suffix sketch and, if terminal, ``n``."""
    level = col("level")
    start = _depth_at_level(level, levels)
    end = _depth_at_level(level + 1, levels)
    return (
        trie_words.withColumn(
            "level", explode(sequence(_first_level(levels), lit(levels - 1)))
        )
        .withColumns({"node": left("word", start), "end": end})
        .withColumn("label", substr("word", start + 1, col("end") - start))
        .groupBy("level", *_NODE_KEY_COLUMNS, "label")
        .agg(
            (count("*") > 1).alias("shared"),
            bit_or(_ending_bit(col("end"))).alias("endings"),
            F.max(when(level == levels - 1, col("n"))).alias("terminal_n"),
        )
    )


def _ending_bit(position: Column) -> Column:
    suffix_hash = F.hash(substr("word", position + 1))
    return call_function("shiftleft", lit(1).cast("long"), suffix_hash.bitwiseAND(63))


def _build_initial_states(trie_words: DataFrame) -> DataFrame:
    """Build each word's state after its stem, in its own trie and in the next shorter one."""
    trie = col("trie")
    target_tries = explode(array(trie, when(trie > 0, trie - 1).otherwise(trie + 1)))
    return (
        trie_words.withColumn("trie", target_tries)
        .filter(trie != 0)
        .withColumns(
            {"position": _stem_length(trie), "node": left("word", _stem_length(trie))}
        )
        .withColumns({"edits": lit(0), "other_n": lit(None).cast("long")})
    )


def _advance_states(transitions: DataFrame) -> DataFrame:
    """Advance each state along its viable edges and prune the other transitions."""
    label = col("label")
    position = col("position")
    edits = col("edits")
    label_length = length(label)
    length_diff = length("word") - F.abs("trie")
    segment = substr("word", position + 1, label_length)
    is_match = segment == label
    # To avoid duplicate pairs, only the word that sorts first may make a substitution.
    can_edit = (edits == 0) & ((length_diff == 1) | (segment < label))
    edit_segment = substr("word", position + 1, label_length + length_diff)
    single_char_case = when(
        label_length == 1, (length_diff == 0) | edit_segment.endswith(label)
    )
    is_one_edit = single_char_case.otherwise(levenshtein(edit_segment, label, 1) == 1)

    next_position = position + label_length + when(is_match, 0).otherwise(length_diff)
    suffix_may_match = col("endings").bitwiseAND(_ending_bit(next_position)) != 0
    has_other_words = (length_diff == 1) | col("shared")
    is_viable = (
        when(is_match & (edits == 0), has_other_words)
        .when(is_match, suffix_may_match)
        .otherwise(can_edit & suffix_may_match & is_one_edit)
    )
    return transitions.filter(is_viable).select(
        "word",
        "trie",
        "n",
        next_position.alias("position"),
        concat("node", label).alias("node"),
        when(is_match, edits).otherwise(1).alias("edits"),
        col("terminal_n").alias("other_n"),
    )


def _extract_neighbour_pairs(terminal_states: DataFrame) -> DataFrame:
    trie = col("trie")
    # An unconsumed character at a terminal node counts as a deletion.
    is_one_edit = col("edits") + length("word") - col("position") == 1
    found_forwards = right("word", _stem_length(-trie)) == right(
        "node", _stem_length(-trie)
    )
    word, other = (
        when(trie > 0, col(name)).otherwise(reverse(name)) for name in ("word", "node")
    )
    pairs = terminal_states.filter(is_one_edit & ((trie > 0) | ~found_forwards))
    return pairs.select(word.alias("word"), "n", other.alias("other"), "other_n")
