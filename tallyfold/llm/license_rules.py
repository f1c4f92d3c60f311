"""Sentence patterns for the licence scanner, and the sequences that identify each licence."""

from __future__ import annotations

from dataclasses import dataclass

# Licence kinds, ordered from most to least restrictive.
PROPRIETARY = "proprietary"
NON_COMMERCIAL = "non_commercial"
NO_DERIVATIVES = "no_derivatives"
COPYLEFT = "copyleft"
PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public_domain"
LICENSE_KINDS = (
    PROPRIETARY,
    NON_COMMERCIAL,
    NO_DERIVATIVES,
    COPYLEFT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
)

# Prefilter: every grant, clause and title contains one of these or matches NAME_CUE_PATTERN.
# Other texts skip sentence splitting.
CUES = (
    "licen",
    "reserved",
    "redistribut",
    "permission",
    "domain",
    "under",
    "governed",
    "subject",
    "advertising",
    "endorse",
    "misrepresented",
)
NAME_CUE_PATTERN = r"(?:apache|bs[dl]|cc|creative|epl|gfdl|gpl|mpl)(?![a-uw-z])"

# Applied in order to a lower-cased sentence to normalise spelling and punctuation.
NORMALIZATION_RULES = (
    (r"[^\p{L}\p{N}]+", " "),
    (r"\blicenc", "licens"),
    (r"\b(?:version|ver|v) ?(?=\d)|(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)\b", "lgpl"),
    (r"\b(?:gnu )?affero (?:general public license|gpl)\b", "agpl"),
    (r"\b(?:gnu )?(?:general public license|gpl)\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r" +", " "),
)

# Phrases that grant the licence named next, as opposed to only mentioning it.
_NOT_NEGATED_PATTERN = r"(?<!\bnot |\bnever |\bno longer |n t )"
GRANT_PATTERN = (
    rf"{_NOT_NEGATED_PATTERN}\b(?:(?:licensed|released|distributed|published|available|provided|offered"
    r"|modify it) under|spdx license identifier)\b|^license\b"
)
# These count as a grant only before an unambiguous licence name ("MIT" alone is ambiguous).
GOVERNANCE_PATTERN = (
    rf"{_NOT_NEGATED_PATTERN}\b(?:subject to the terms of|governed by)\b"
)
EXPLICIT_LICENSE_PATTERN = rf"licens|{NAME_CUE_PATTERN}"
# Before a grant, these indicate that it applies to something the work mentions or contains.
INCIDENTAL_MENTION_PATTERN = r"\b(?:an?|uses?|using|includes?|contains?|which|that|third party|parts?|portions?)\b"

# Filler words allowed between a grant phrase and its licence names, or between the names.
FILLER_PATTERN = (
    r"an?|the|terms|conditions|of|and|or|either|both|gnu|open source|licenses?|only|any|later"
    r"|international|unported|[0-9]+"
)
# Optional date and URL following the name in a licence title.
TITLE_END_PATTERN = (
    r"(?: (?:january|february|march|april|may|june|july|august|september|october|november|december)"
    r" [0-9]+)?(?: https? .*)?"
)

# SPDX id, kind and normalised name pattern of each licence that a grant can name.
NAMED_LICENSES = (
    ("MIT", PERMISSIVE, r"mit"),
    ("ISC", PERMISSIVE, r"isc"),
    ("Apache-2.0", PERMISSIVE, r"apache(?: software)?(?: license)? 2"),
    ("BSD-2-Clause", PERMISSIVE, r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSD-3-Clause", PERMISSIVE, r"bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSL-1.0", PERMISSIVE, r"boost software license|bsl 1 0"),
    ("GPL-1.0", COPYLEFT, r"gpl(?: license)? 1"),
    ("GPL-2.0", COPYLEFT, r"gpl(?: license)? 2"),
    ("GPL-3.0", COPYLEFT, r"gpl(?: license)? 3"),
    ("LGPL-2.0", COPYLEFT, r"lgpl(?: license)? 2(?! 1\b)"),
    ("LGPL-2.1", COPYLEFT, r"lgpl(?: license)? 2 1"),
    ("LGPL-3.0", COPYLEFT, r"lgpl(?: license)? 3"),
    ("AGPL-3.0", COPYLEFT, r"agpl(?: license)? 3"),
    ("MPL-1.1", COPYLEFT, r"mpl 1 1"),
    ("MPL-2.0", COPYLEFT, r"mpl 2"),
    ("EPL-2.0", COPYLEFT, r"(?:eclipse public license|epl) 2"),
    ("GFDL-1.2", COPYLEFT, r"(?:free documentation license|gfdl) 1 2"),
    ("GFDL-1.3", COPYLEFT, r"(?:free documentation license|gfdl) 1 3"),
    ("CC0-1.0", PUBLIC_DOMAIN, r"cc0|cc zero"),
    ("Unlicense", PUBLIC_DOMAIN, r"unlicense"),
    *(
        (
            f"CC-{terms}-{version}.0",
            kind,
            rf"cc {terms.lower().replace('-', ' ')} {version}",
        )
        for terms, kind in (
            ("BY", PERMISSIVE),
            ("BY-SA", COPYLEFT),
            ("BY-ND", NO_DERIVATIVES),
            ("BY-NC", NON_COMMERCIAL),
            ("BY-NC-SA", NON_COMMERCIAL),
            ("BY-NC-ND", NON_COMMERCIAL),
        )
        for version in (3, 4)
    ),
)

# Identifier and normalised pattern of each sentence from the standard licence texts.
CLAUSES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification "
    r"are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "unencumbered": r"free and unencumbered software released into the public domain",
    "dedication": r"(?<!not |unencumbered software )(?:released|placed|dedicated) (?:in|into|to) "
    r"the public domain",
    "rights_reserved": r"all rights reserved",
}


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence from consecutive sentences with these identifiers."""

    license: str
    kind: str
    identifiers: tuple[str, ...]


_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")

# A rule consumes the sentences it matches, so longer rules must come before their prefixes.
RULES = (
    LicenseRule("BSD-4-Clause", PERMISSIVE, (*_BSD_CLAUSES, "bsd_advertising")),
    LicenseRule("BSD-3-Clause", PERMISSIVE, (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_notice")),
    LicenseRule("ISC", PERMISSIVE, ("isc_grant",)),
    LicenseRule("Zlib", PERMISSIVE, ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unencumbered",)),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, ("dedication",)),
    *(LicenseRule(name, kind, (f"grants_{name}",)) for name, kind, _ in NAMED_LICENSES),
)

# Many open licences begin with "all rights reserved", so the phrase is ignored next to a matched
# licence and anywhere in a full licence text (one that starts with the licence title).
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "All-Rights-Reserved", PROPRIETARY, ("rights_reserved",)
)
