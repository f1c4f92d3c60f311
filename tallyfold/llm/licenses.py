"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each sentence is normalised and tagged with the identifiers of the licence patterns it matches. This
reduces the text to a short identifier sequence, which is matched against ordered licence rules. The
scan is a single projection of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyfold.functions.basics import evaluate_once
from tallyfold.llm import license_rules as known
from tallyfold.llm.corpus import read_table

NONE, UNKNOWN = "none", "unknown"
_UNRELATED, _USED_UP = "-", "+"
_ASIDE, _TITLE = "<aside>", "<title>"

# A sentence ends at terminal punctuation (except after an abbreviation) or at a line without words.
# Other line breaks are not sentence boundaries, because licence headers are hard-wrapped.
_SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\b(?i:v|ver|inc|ltd)\.)\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``kind``, ``evidence`` and ``conflict`` for each document.

    ``licenses`` holds sorted SPDX ids, and ``kind`` is the most restrictive of their kinds. It is
    ``unknown`` if a text mentions licensing but matches no rule, and ``none`` if there is no
    mention, as for a null or empty text. ``evidence`` lists each normalised licence-related
    ``sentence`` with its ``identifiers``. ``conflict`` flags a text that grants a licence but
    reserves all rights elsewhere, which makes it proprietary.

    Rows are processed independently, regardless of id, in time linear in the text length. Other
    columns are ignored, and empty input produces empty output.
    """
    lowercased = documents.select("doc_id", lower("text").alias("text"))
    raw_sentences = when(
        _has_license_cue(col("text")), split("text", _SENTENCE_END_PATTERN)
    ).otherwise(array())
    # Drop fragments left over from list numbering such as "2.".
    sentences = F.filter(
        transform(raw_sentences, _normalise), lambda s: s.rlike(r"\p{L}{2}")
    )
    tagged = lowercased.select(
        "doc_id", transform(sentences, _tag_sentence).alias("sentences")
    )

    evidence = F.filter("sentences", lambda s: s["identifiers"] != _UNRELATED)
    matched = tagged.select(
        "doc_id",
        evidence.alias("evidence"),
        _apply_rules(array_join("sentences.identifiers", "")).alias("rules"),
    )
    kinds = array_intersect(lit(list(known.LICENSE_KINDS)), "rules.kind")
    fallback_kind = when(size("evidence") > 0, UNKNOWN).otherwise(NONE)
    return matched.select(
        "doc_id",
        sort_array(array_distinct("rules.license")).alias("licenses"),
        coalesce(get(kinds, 0), fallback_kind).alias("kind"),
        "evidence",
        (array_contains(kinds, known.PROPRIETARY) & (size(kinds) > 1)).alias(
            "conflict"
        ),
    )


def license_scan_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licences declared in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("licenses").cast("long").alias("n_licenses"),
        "kind",
        array_join("evidence.identifiers", "").alias("sentence_ids"),
        "conflict",
    )


def _has_license_cue(text: Column) -> Column:
    return greatest(*(text.contains(cue) for cue in known.CUES)) | text.rlike(
        known.NAME_CUE_PATTERN
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in known.NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _format_identifiers(*identifiers: str) -> str:
    return "".join(f"<{identifier}>" for identifier in identifiers)


def _tag_sentence(sentence: Column) -> Column:
    """Tag a sentence with an identifier for each standard clause and each granted licence.

    A licence counts as granted if its name directly follows a grant phrase, or if the sentence
    consists only of its title.
    """

    def tag_if_matches(text: Column, pattern: str, identifier: str) -> Column:
        return when(text.rlike(rf"\b(?:{pattern})\b"), _format_identifiers(identifier))

    def extract_names(prefix: str, suffix: str = "") -> Column:
        names = "|".join(name for _, _, name in known.NAMED_LICENSES)
        pattern = rf"(?:{prefix})((?: ?(?:{names}|{known.FILLER_PATTERN})\b)++){suffix}"
        return regexp_extract_all(sentence, lit(pattern))

    def tag_grants(phrases: Column) -> Column:
        def tag_license_names(text: Column) -> Column:
            tags = (
                tag_if_matches(text, name, f"grants_{spdx}")
                for spdx, _, name in known.NAMED_LICENSES
            )
            return when(text != "", nullif(concat_ws("", *tags), lit("")))

        return evaluate_once(array_join(phrases, "|"), tag_license_names)

    def filter_explicit(phrases: Column) -> Column:
        return F.filter(
            phrases, lambda phrase: phrase.rlike(known.EXPLICIT_LICENSE_PATTERN)
        )

    governing_names = filter_explicit(extract_names(known.GOVERNANCE_PATTERN))
    grant_ids = tag_grants(concat(extract_names(known.GRANT_PATTERN), governing_names))
    subject = split(sentence, f"{known.GRANT_PATTERN}|{known.GOVERNANCE_PATTERN}", 2)[0]
    incidental_tag = when(
        subject.rlike(known.INCIDENTAL_MENTION_PATTERN), _ASIDE
    ).otherwise("")
    matched_ids = concat_ws(
        "",
        *(
            tag_if_matches(sentence, pattern, identifier)
            for identifier, pattern in known.CLAUSES.items()
        ),
        coalesce(
            evaluate_once(
                grant_ids,
                lambda ids: when(
                    ids != "", concat(incidental_tag, ids, incidental_tag)
                ),
            ),
            concat(
                lit(_TITLE),
                tag_grants(
                    filter_explicit(extract_names("^", f"{known.TITLE_END_PATTERN}$"))
                ),
            ),
        ),
    )
    fallback_id = coalesce(
        tag_if_matches(sentence, "licens(?:e|ed|es|ing)", UNKNOWN), lit(_UNRELATED)
    )
    identifiers = evaluate_once(
        matched_ids, lambda ids: when(ids != "", ids).otherwise(fallback_id)
    )
    identifiers = when(_has_license_cue(sentence), identifiers).otherwise(_UNRELATED)
    return struct(sentence.alias("sentence"), identifiers.alias("identifiers"))


def _apply_rules(sequence: Column) -> Column:
    """Return the rules matching an identifier sequence. Each consumes the sentences it matches."""

    def rule_to_struct(rule: known.LicenseRule) -> Column:
        fields = {
            "license": rule.license,
            "kind": rule.kind,
            "wants": _format_identifiers(*rule.identifiers),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def make_state(remaining: Column, matched_rules: Column) -> Column:
        return struct(remaining.alias("rest"), matched_rules.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc["rest"], rule["wants"], lit(_USED_UP))
        updated = make_state(remaining, array_append(acc["found"], rule))
        return when(acc["rest"].contains(rule["wants"]), updated).otherwise(acc)

    def finalize(acc: Column) -> Column:
        reserved_id = _format_identifiers(*known.ALL_RIGHTS_RESERVED_RULE.identifiers)
        ignore_pattern = f"^{_TITLE}.*|{reserved_id}(?=({_TITLE})?[{_USED_UP}])|(?<=[{_USED_UP}]){reserved_id}"
        remaining = regexp_replace(acc["rest"], ignore_pattern, "")
        return apply_rule(make_state(remaining, acc["found"]), rights_reserved_rule)[
            "found"
        ]

    rights_reserved_rule = rule_to_struct(known.ALL_RIGHTS_RESERVED_RULE)
    initial_state = make_state(sequence, array_repeat(rights_reserved_rule, 0))
    return aggregate(
        array(*map(rule_to_struct, known.RULES)), initial_state, apply_rule, finalize
    )
