"""Tests for license scanning on synthetic texts with embedded license notices."""

from __future__ import annotations

import re

import pytest

from tests.frames import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_table_rows,
)
from vagalake.llm.license_templates import TEMPLATES
from vagalake.llm.licenses import Banding, license_notices, scan_licenses


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize(
    "banding", [Banding(), Banding(window=6, rows=2, miss_chance=0.01)]
)
def test_banding_meets_target_false_negative_rate(banding):
    assert (
        1 - banding.miss_chance
        <= banding.collision_chance(1 / banding.window)
        < 1 - banding.miss_chance / 2
    )


def test_each_template_matches_only_its_license_at_every_alignment(spark):
    cases = [
        (name, template, offset)
        for name, template in TEMPLATES
        for offset in (0, 40, 41, 42)
    ]
    texts = [
        f"{generate_text(1, offset)}\n{template.upper()}. {generate_text(2, offset % 2 * 30)}"
        for _, template, offset in cases
    ]
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts)), "notices")
    for doc_id, (name, _, offset) in enumerate(cases):
        assert [
            (notice.license, notice.containment, notice.first_word)
            for notice in actual[doc_id]
        ] == [(name, 1, offset)]


@pytest.mark.parametrize("banding", [Banding(), Banding(rows=2)])
def test_containment_of_edited_notices_matches_brute_force(spark, banding):
    template = generate_text(9, 60)
    edited_notices = [
        " ".join(
            "changed" if i % interval == 0 else word
            for i, word in enumerate(template.split(), 1)
        )
        for interval in range(2, 40)
    ]
    containment_scores = [
        len(shingles(text) & shingles(template)) / len(shingles(template))
        for text in edited_notices
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 300)} {text} {generate_text(1, 300)}"
            for seed, text in enumerate(edited_notices, 20)
        ],
    )
    actual = collect_by_doc_id(
        scan_licenses(docs, [("own", template)], banding=banding), "notices.containment"
    )
    assert actual == {
        doc_id: [score] * (score >= 0.8)
        for doc_id, score in enumerate(containment_scores)
    }


def test_detects_tags_titles_and_older_versions_but_ignores_unknown_versions(spark):
    notice = (
        "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    cases = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "Photo: CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": ["LGPL-3.0"],
        "licensed under the GNU General Public License, version 3.0.": ["GPL-3.0"],
        notice.format("General", 1): ["GPL-1.0"],
        notice.format("Library General", 2): ["LGPL-2.0"],
        notice.format("General", 2.1): [],
        notice.format("General", 4): [],
        notice.format("Affero General", 2): [],
        "Licensed under the Apache License, Version 3.0": [],
        "CC BY-SA 5.0": [],
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "notices.license"
    ) == dict(enumerate(cases.values()))


def test_deduplicates_repeated_notices_in_long_text(spark):
    text = (
        " All rights reserved. ".join(generate_text(seed, 100) for seed in range(500))
        + " Released under the MIT License."
    )
    notices = scan_licenses(documents(spark, [text])).first().notices
    assert [notice.license for notice in notices] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_query_detects_licenses_without_python_udfs(spark, medium_dir):
    license_by_marker = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    result = license_notices(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", get_executed_plan(result)
    )
    assert {row.doc_id: row.licenses for row in result.collect()} == {
        row["doc_id"]: ",".join(
            name for marker, name in license_by_marker.items() if marker in row["text"]
        )
        for row in read_table_rows(medium_dir, "documents")
    }


def test_handles_edge_case_rows_and_empty_table(spark):
    templates = [
        ("copied", generate_text(4, 10)),
        ("nameless", generate_text(6, 10)),
        ("short", "two words"),
    ]
    actual = [
        (row.doc_id, [notice.license for notice in row.notices])
        for row in scan_licenses(create_edge_case_documents(spark), templates).collect()
    ]
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    assert {doc_id: licenses for doc_id, licenses in actual if licenses} == {
        4: ["copied"],
        5: ["copied"],
        None: ["nameless"],
    }
    assert scan_licenses(documents(spark, [])).isEmpty()
