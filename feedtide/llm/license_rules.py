"""Licence sentence patterns, and rules that map sequences of sentences to licences.

Patterns match normalised text: lowercased, with the American spelling of "license", and with each run
of non-alphanumeric characters collapsed to one space. The wording comes from the public licence texts
and their standard notices. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Rule(NamedTuple):
    """A licence rule. ``sentences`` lists consecutive sentence ids: ``A|B`` matches either, and ``A?`` is optional."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# A sentence containing one of these stems counts as legal text, even if no pattern matches it.
LEGAL_STEMS = "licen[cs]|copyright|rights|redistribut|permission|warrant|liab|advertising|domain|misrepresent|cc0|cc.by"
# Sentence ids for an unmatched legal sentence and for a negation such as "is not licensed under".
UNKNOWN = "UNKNOWN"
DENIAL = "DENIAL"

_VERB = "(?:licensed|released|distributed|published|provided|available|offered|covered|governed|subject)"
_UNDER = (
    f"(?:{_VERB}(?: to you)? (?:under|by|to)|under the terms of|license identifier)"
)
_GRANT = f"{_UNDER}(?: the terms(?: and conditions)? of)?(?: the| an?)?"
_VERSION = "(?: license)?(?: version| v)? ?"
# These only qualify a grant. On their own they are ordinary prose, as in "sooner or later".
_QUALIFIERS = (DENIAL, "OR_LATER")
# "Published by MIT" and "provided by zlib" credit an institution or a program; they do not grant a licence.
_ATTRIBUTION = "(?:released|distributed|published|provided|available|offered)(?: to you)? (?:by|to)(?: the| an?)?"
_AMBIGUOUS_NAMES = "(?:mit|isc|zlib|apache)"

# Licences granted by name in a single sentence: (licence id, category, name pattern).
_NAMED_LICENSES = (
    ("Apache-2.0", "permissive", f"apache(?: software)?{_VERSION}2(?: 0)?"),
    ("Apache-1.1", "permissive", f"apache(?: software)?{_VERSION}1 1"),
    ("MIT", "permissive", "(?:mit(?= license| style|$)|expat license)"),
    ("ISC", "permissive", "isc(?= license|$)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        "(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)",
    ),
    ("BSL-1.0", "permissive", f"(?:boost software|bsl){_VERSION}1 0"),
    ("Zlib", "permissive", "zlib(?= license|$)"),
    ("Artistic-2.0", "permissive", f"artistic{_VERSION}2(?: 0)?"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public|mpl){_VERSION}2(?: 0)?"),
    ("MPL-1.1", "copyleft", f"(?:mozilla public|mpl){_VERSION}1 1"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public|epl){_VERSION}2(?: 0)?"),
    ("EPL-1.0", "copyleft", f"(?:eclipse public|epl){_VERSION}1(?: 0)?"),
    ("CC0-1.0", "public_domain", "(?:(?:creative commons )?cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
)
# GNU licences: (code, name pattern, versions). Each version also has an "or later" variant.
_GNU_LICENSES = (
    ("AGPL", "affero general public", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public", ("3.0", "2.1", "2.0")),
    ("GPL", "general public", ("3.0", "2.0", "1.0")),
    ("GFDL", "free documentation", ("1.3", "1.2", "1.1")),
)
# Creative Commons licences (longest code first), followed by their condition patterns and versions.
_CC_LICENSES = (
    ("BY-NC-ND", "non_commercial"),
    ("BY-NC-SA", "non_commercial"),
    ("BY-NC", "non_commercial"),
    ("BY-ND", "no_derivatives"),
    ("BY-SA", "copyleft"),
    ("BY", "permissive"),
)
_CC_CONDITIONS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_VERSIONS = ("4.0", "3.0", "2.0")

# Patterns for clauses of full licence texts, and for generic clauses that can accompany any licence.
_CLAUSES = {
    DENIAL: f"(?:not|never|no longer)(?= (?:be |been )?{_VERB} (?:under|by|to))",
    "OR_LATER": "or (?:at your option )?(?:any later version|later)",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_NOTICE": "the above copyright notice and this permission notice .{0,40}?shall be included in all copies",
    "MIT_AS_IS": "the software is provided as is without warranty of any kind",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ISC_NOTICE": "provided that the above copyright notice and this permission notice appear in all copies",
    "ISC_AS_IS": "the software is provided as is and .{1,60}? disclaims? all warranties",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "BSD_AS_IS": "this software is provided .{0,120}?as is and any express(?:ed)? or implied warranties",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "DEDICATION": "this (?:work|file|code|software|text) is (?:hereby )?(?:[a-z]+ed )?(?:in|into|to) the public domain",
    "COPYRIGHT": "copyright (?:c )?(?:19|20)[0-9][0-9]",
    "RIGHTS_RESERVED": "all rights reserved",
}
_LICENSE_TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT BSD_AS_IS",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT BSD_AS_IS",
    ),
    Rule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_AS_IS"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE MIT_AS_IS?"),
    Rule("MIT-0", "permissive", "MIT_GRANT MIT_AS_IS"),
    Rule("ISC", "permissive", "ISC_GRANT ISC_NOTICE ISC_AS_IS?"),
    Rule("0BSD", "permissive", "ISC_GRANT ISC_AS_IS"),
    Rule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED"),
    Rule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    Rule("LicenseRef-public-domain", "public_domain", "DEDICATION"),
)
# Fallback for "all rights reserved" when no licence follows it.
RIGHTS_RESERVED_RULE = Rule(
    "LicenseRef-all-rights-reserved", "proprietary", "RIGHTS_RESERVED"
)


def build_notice_pattern(sentence_patterns: Mapping[str, str]) -> str:
    """Build a regex that detects normalised notices without a legal stem. The shared grant prefix is tried once."""
    patterns = [
        pattern
        for name, pattern in sentence_patterns.items()
        if name not in _QUALIFIERS
    ]
    alternatives = [pattern for pattern in patterns if not pattern.startswith(_GRANT)]
    if name_patterns := [
        pattern.removeprefix(_GRANT)
        for pattern in patterns
        if pattern.startswith(_GRANT)
    ]:
        alternatives.append(
            f"(?!{_ATTRIBUTION} {_AMBIGUOUS_NAMES}){_GRANT}(?:{'|'.join(name_patterns)})"
        )
    return rf"(?<![^ ])(?:{'|'.join(alternatives) or '(?!)'})\b"


def _build_grant_rules() -> tuple[dict[str, str], list[Rule]]:
    """Build the sentence patterns and rules for licences granted by name."""

    def version_pattern(version: str) -> str:
        return version.replace(".0", r"(?: 0|(?! [1-9]\b))").replace(".", " ")

    patterns = {}
    rules = []
    named_licenses = list(_NAMED_LICENSES)
    for code, category in _CC_LICENSES:
        conditions = " ".join(
            f"(?:{part.lower()}|{_CC_CONDITIONS[part]})" for part in code.split("-")
        )
        name = f"(?:cc|creative commons) {conditions}{_VERSION}"
        named_licenses += [
            (f"CC-{code}-{version}", category, name + version_pattern(version))
            for version in _CC_VERSIONS
        ]
    for license, category, name in named_licenses:
        patterns[f"UNDER_{license}"] = f"{_GRANT} {name}"
        rules.append(Rule(license, category, f"UNDER_{license}"))
    publisher = (
        "(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    for code, name, versions in _GNU_LICENSES:
        for version in versions:
            license = f"{code}-{version}"
            title = f"(?:gnu )?(?:{name}|{code.lower()})"
            patterns[f"UNDER_{license}"] = (
                f"{_GRANT} {title}{publisher}{_VERSION}{version_pattern(version)}"
            )
            rules.append(
                Rule(f"{license}-or-later", "copyleft", f"UNDER_{license} OR_LATER")
            )
            rules.append(Rule(f"{license}-only", "copyleft", f"UNDER_{license}"))
    return patterns, rules


_GRANT_SENTENCES, _GRANT_RULES = _build_grant_rules()
SENTENCES = {**_CLAUSES, **_GRANT_SENTENCES}
RULES = (*_LICENSE_TEXT_RULES, *_GRANT_RULES)
