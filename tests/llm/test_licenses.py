import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tillstream.llm.license_notices import NOTICES
from tillstream.llm.licenses import UNKNOWN, scan_licenses
from tillstream.llm.queries import document_licenses

pytestmark = pytest.mark.usefixtures("native_steps")

# Synthetic statements, none of which appear in the classifier's training data.
HELD_OUT_CASES = {
    "The plugin and its manual are published under the MIT licence.": "MIT",
    "Copyright 2019 Example Ltd. Provided under the Apache License 2.0; see the NOTICE file.": "Apache",
    "You can share this tool under the GNU General Public License, either version 2 or any later one.": "GPL",
    "These bindings fall under the GNU Lesser General Public License v3.": "LGPL",
    "Our server is offered under the GNU Affero General Public License.": "AGPL",
    "Photos on this page: CC BY-SA 3.0, by their authors.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
    "This article is distributed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "The engine is covered by the Mozilla Public License 2.0.": "MPL",
    "© 2021 Example Corp. ALL RIGHTS RESERVED.": "proprietary",
    "The data set is released under CC0 1.0 Universal.": "public-domain",
    "The general lost his license to fish in public waters.": UNKNOWN,
    "MIT researchers released a study of Apache history.": UNKNOWN,
    "This work is licensed under the Example Community License.": UNKNOWN,
    "We reserved all the tables.": UNKNOWN,
}
# Synthetic paragraphs that mention multiple licenses.
MULTI_LICENSE_CASES = {
    "You may choose between the MIT License and the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "// SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause": ["BSD", "GPL"],
    "The code is under the GNU Lesser General Public License, the manual under CC BY-SA 4.0.": [
        "CC-BY-SA",
        "LGPL",
    ],
    "Text: CC BY-NC 4.0. Photos: all rights reserved.": ["CC-BY-NC", "proprietary"],
}
# License statements that appear in the sample corpus.
STORED_LICENSE_CASES = {
    "Released under the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache",
    "GNU General Public License": "GPL",
    "CC BY-NC 4.0": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


def test_classifies_held_out_statements_and_edge_case_rows(spark):
    two_license_text = f"{random_text('long', 100_000)}\nAll rights reserved.\n\n{random_text(2, 300)} Released under the MIT License. Thanks"
    rows = [
        *enumerate(HELD_OUT_CASES),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, two_license_text),
        (200, two_license_text),
        (None, "All rights reserved."),
    ]
    docs = with_clashing_columns(documents(spark, rows), "license", "family", "grams")
    actual = collect_by_id(scan_licenses(docs), "license", "families", "findings")

    assert {
        text: actual[doc_id][0] for doc_id, text in enumerate(HELD_OUT_CASES)
    } == HELD_OUT_CASES
    assert all(
        actual[doc_id] == (UNKNOWN, [], [])
        for doc_id, _ in enumerate(EDGE_CASE_TEXTS, 100)
    )
    assert [(x["paragraph"], x["family"], x["confirmed"]) for x in actual[200][2]] == [
        (1, "proprietary", True),
        (3, "MIT", True),
    ]
    assert None not in actual and all(
        0 < x["probability"] <= 1 for *_, findings in actual.values() for x in findings
    )


def test_detects_exactly_the_license_families_named_in_a_paragraph(spark):
    single_license_cases = {
        text: [] if family == UNKNOWN else [family]
        for text, family in HELD_OUT_CASES.items()
    }
    notice_cases = {
        text: [family] for family, texts in NOTICES.items() for text in texts
    }
    expected = MULTI_LICENSE_CASES | single_license_cases | notice_cases
    actual = collect_by_id(scan_licenses(documents(spark, list(expected))), "families")
    assert {text: actual[doc_id] for doc_id, text in enumerate(expected)} == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_declared_license_families_in_sample_corpus(spark, tables):
    expected = {
        doc_id: sorted(
            family
            for statement, family in STORED_LICENSE_CASES.items()
            if statement in text
        )
        for doc_id, text in read_texts_by_id(tables).items()
    }
    assert (
        any(expected.values())
        and collect_by_id(document_licenses(spark, tables), "families") == expected
    )
