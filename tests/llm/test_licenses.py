"""Test license detection, using synthetic notices and fictional copyright holders."""

import random
import re
from itertools import product

import pytest

from tallyfold.llm import license_rules
from tallyfold.llm.licenses import license_scan_query, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, listed, get_physical_plan

BSD = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included."
MENTION = "All rights reserved. This page uses a library released under MIT."

CASES = {
    "some words\nReleased under the MIT License.": (["MIT"], "permissive"),
    "LICENCED UNDER THE APACHE LICENCE, V2.0": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "# You can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
    "# Public License as published by the Free Software Foundation; either version 2.1.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR GPLv2": (["GPL-2.0", "MIT"], "copyleft"),
    "This file is governed by the GPL v3.": (["GPL-3.0"], "copyleft"),
    "Use is subject to the terms of CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under Creative Commons Attribution-ShareAlike 3.0.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "All rights reserved\nLicensed under the ISC license": (["ISC"], "permissive"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD.replace("1.", "-").replace("2. ", "- "): (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    f"{MIT_GRANT}\n\n{MIT_NOTICE}": (["MIT"], "permissive"),
    f"{MIT_NOTICE} {MIT_GRANT}": ([], "unknown"),
    f"{MIT_GRANT} It must not be sold. {MIT_NOTICE}": ([], "unknown"),
    "This is not released under the MIT License.": ([], "unknown"),
    "Licensed under terms of our own.": ([], "unknown"),
    "She studied at MIT under a famous teacher.": ([], "none"),
    "The lab is governed by MIT and Harvard.": ([], "none"),
    "Where? MIT. Prints are available under request at the MIT shop.": ([], "none"),
    "Use is governed by the MIT license.": (["MIT"], "permissive"),
    "Released under the MIT license, not the GPL v3.": (["MIT"], "permissive"),
    "Licensed under the MIT or the Apache 2.0 license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    MENTION: (["All-Rights-Reserved", "MIT"], "proprietary"),
    "CC BY-NC-SA 4.0": (["CC-BY-NC-SA-4.0"], "non_commercial"),
    "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nThis License applies.": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "GNU Free Documentation License\nVersion 1.3, 3 November 2008": (
        ["GFDL-1.3"],
        "copyleft",
    ),
    "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\nExhibit A. All Rights Reserved.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "Released under " + "the " * 50_000 + "MIT License": (["MIT"], "permissive"),
    "Filler under way. " * 5000
    + "Released under the MIT License": (["MIT"], "permissive"),
}


def expand_pattern(pattern):
    """Expand a regex of words and alternations into the set of phrases it matches."""
    pattern = re.sub(r"\(\?<![^)]*\)|\\b|\^", "", pattern)
    if not (group := re.search(r"\(\?:([^()]*)\)(\??)", pattern)):
        return set(pattern.split("|"))
    prefix = pattern[: group.start()]
    suffix = pattern[group.end() :]
    options = group[1].split("|") + [""] * len(group[2])
    return {
        phrase
        for option in options
        for phrase in expand_pattern(prefix + option + suffix)
    }


@pytest.fixture(scope="module")
def scanned(spark):
    rows = listed(scan_licenses(documents(spark, enumerate(CASES))))
    return {list(CASES)[doc_id]: scan_result for doc_id, *scan_result in rows}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_from_sentence_content_and_order(scanned, text):
    assert tuple(scanned[text][:2]) == CASES[text]


def test_evidence_contains_normalized_sentence(scanned):
    expected = {
        "sentence": "licensed under cc by nc 4 0",
        "identifiers": "<grants_CC-BY-NC-4.0>",
    }
    assert scanned["Licensed under CC BY-NC 4.0."][2] == [expected]


def test_flags_rights_reserved_with_license_mention_as_conflict(scanned):
    assert [text for text, (*_, conflict) in scanned.items() if conflict] == [MENTION]


def test_rule_matching_agrees_with_list_based_reference(spark):
    sentences = {
        name: min(expand_pattern(pattern))
        for name, pattern in license_rules.CLAUSES.items()
    }
    sentences |= {"grants_MIT": "Released under the MIT License", None: "Rain fell"}
    rules = [
        rule
        for rule in license_rules.RULES
        if sentences.keys() >= set(rule.identifiers)
    ]
    rng = random.Random(0)
    fragments = [*(rule.identifiers for rule in rules), *zip(sentences)]
    clause_sequences = [
        [name for fragment in rng.choices(fragments, k=5) for name in fragment]
        for _ in range(300)
    ]

    def match_licenses(names):
        names, licenses = [None, *names, None], set()
        for rule, start in product(rules, range(len(names))):
            if tuple(names[start : start + len(rule.identifiers)]) == rule.identifiers:
                names[start : start + len(rule.identifiers)] = ["used"] * len(
                    rule.identifiers
                )
                licenses.add(rule.license)
        for prev_name, name, next_name in zip(names, names[1:], names[2:]):
            if name == "rights_reserved" and "used" not in (prev_name, next_name):
                licenses.add("All-Rights-Reserved")
        return sorted(licenses)

    documents_df = documents(
        spark,
        enumerate(". ".join(map(sentences.get, names)) for names in clause_sequences),
    )
    actual = sorted(listed(scan_licenses(documents_df).select("doc_id", "licenses")))
    assert actual == list(enumerate(map(match_licenses, clause_sequences)))


def test_keyword_prefilter_has_no_false_negatives(spark, monkeypatch):
    grants = [f"{phrase} MIT" for phrase in expand_pattern(license_rules.GRANT_PATTERN)]
    grants += [
        f"{phrase} MPL 2" for phrase in expand_pattern(license_rules.GOVERNANCE_PATTERN)
    ]
    clauses = [
        phrase
        for pattern in license_rules.CLAUSES.values()
        for phrase in expand_pattern(pattern)
    ]
    documents_df = documents(spark, enumerate(grants + clauses))
    prefiltered_results = sorted(listed(scan_licenses(documents_df)))
    monkeypatch.setattr(license_rules, "CUES", (*license_rules.CUES, ""))
    assert prefiltered_results == sorted(listed(scan_licenses(documents_df)))
    assert all(category != "none" for _, _, category, *_ in prefiltered_results)


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = scan_licenses(documents(spark, EDGE_CASE_ROWS))
    assert listed(result_df) == [
        (doc_id, [], "none", [], False) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert listed(scan_licenses(documents(spark, []))) == []


def test_query_finds_all_sample_notices_without_shuffle(spark, sample_dir):
    result_df = license_scan_query(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = documents_df.filter(
        documents_df.text.contains("Licensed under the Apache License, Version 2")
    )
    actual_df = result_df.filter(result_df.licenses.contains("Apache-2.0"))
    assert (
        to_multiset(actual_df.select("doc_id"))
        == to_multiset(expected_df.select("doc_id"))
        != to_multiset([])
    )
