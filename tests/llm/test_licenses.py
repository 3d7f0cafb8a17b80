import pytest

from feedtide.llm.license_rules import RULES, SENTENCES
from feedtide.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

# Synthetic notices based on the wording of the public licenses.
BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.\n\nRedistribution and use in source and binary forms, "
    "with or\nwithout modification, are permitted provided that the following conditions are met:",
    "* Redistributions of source code must retain the above copyright notice, this list of conditions.",
    "2. Redistributions in binary form must reproduce the above copyright\n * notice, this list of conditions.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software.\n#\n"
    "# The above copyright notice and this permission notice shall be included in all copies of the Software.\n"
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GPL = (
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General\nPublic License "
    "as published by the Free Software Foundation; either version 2.1 of the License, "
    "or (at your option) any later version."
)
CASES = [
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:3] + BSD[4:]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([BSD[0].partition("\n\n")[2], BSD[2], BSD[1], BSD[4]]), [], "unknown"),
    (
        "\n".join(
            [BSD[0].partition("\n\n")[2], *BSD[1:3], "No licence for weekends.", BSD[4]]
        ),
        [],
        "unknown",
    ),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Prose\nThis work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("RELEASED under   the MIT Licence!", ["MIT"], "permissive"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0. Prose.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("All rights reserved.", ["LicenseRef-all-rights-reserved"], "proprietary"),
    (
        "All rights reserved. Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Released under the MIT License. Licensed under CC BY-ND 4.0. " * 2,
        ["MIT", "CC-BY-ND-4.0"],
        "no_derivatives",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("We studied at MIT and saw an Apache 2.0 km away.", [], "none"),
    (
        random_text(1, 40_000) + ". Released under the ISC license.",
        ["ISC"],
        "permissive",
    ),
    ("Released under the GNU GPL v3.", ["GPL-3.0-only"], "copyleft"),
    (
        "Distributed under the terms of the GNU AGPL version 3.",
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    (
        "Available under Creative Commons Attribution-NonCommercial 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    ("# Covered\n# by the MPL 2.0", ["MPL-2.0"], "copyleft"),
    ("This is not released under the GNU GPL v3.", [], "unknown"),
    ("Sooner or later it rains. The hall is not available to guests.", [], "none"),
    ("The study was published by MIT. Compression is provided by zlib.", [], "none"),
]
NAMED_LICENSE_RULES = [rule for rule in RULES if rule.sentences.startswith("UNDER_")]


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(
        make_documents_df(
            spark,
            [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
            + make_edge_case_rows(),
        )
    ).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses_and_category(scanned, number):
    assert [
        (row.licenses, row.category) for row in scanned if row.doc_id == number
    ] == [CASES[number][1:]]


def test_detects_named_licenses_without_license_keyword(spark):
    names = [
        rule.license.removesuffix("-only").replace(
            "CC-BY", "Creative Commons Attribution"
        )
        for rule in NAMED_LICENSE_RULES
    ]
    notices = [f"Some prose. Released under {name}. More prose." for name in names]
    result = (
        scan_licenses(make_documents_df(spark, list(enumerate(notices))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.category) for row in result] == [
        ([rule.license], rule.category) for rule in NAMED_LICENSE_RULES
    ]


def test_edge_case_rows_have_no_license(scanned):
    edge_case_results = [
        tuple(row)[1:] for row in scanned if row.doc_id not in range(len(CASES))
    ]
    assert edge_case_results == [([], [], "none")] * len(make_edge_case_rows())


def test_rules_reference_only_known_sentences():
    referenced_names = {
        name
        for rule in RULES
        for step in rule.sentences.split()
        for name in step.rstrip("?").split("|")
    }
    assert referenced_names <= set(SENTENCES)
