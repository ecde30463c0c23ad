"""Test license detection rules, the keyword prefilter and overlap resolution. All notices are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.license_rules import FAMILY, NAME, RULES, LicenseRule
from quotelake.llm.licenses import LicenseScanner, scan_licenses
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    edge_case_documents,
    edge_case_rows,
)

SCANNER = LicenseScanner(RULES)


def detect_license_labels(text, scanner=SCANNER):
    return [detection[0] for detection in scanner.scan(text.encode())[1]]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        (
            'Licensed under the Apache License,\n * Version 2.0 (the "License");',
            ["apache-2.0"],
        ),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License v3", ["agpl-3.0"]),
        ("GNU Library General Public License", ["lgpl"]),
        ("Dual: GPLv3 or BSD-3-Clause", ["gpl-3.0", "bsd-3-clause"]),
        (
            "the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
            "License, or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", ["cc-by-nc-sa"]),
        (
            "See https://creativecommons.org/licenses/by-nd/4.0/ and CC BY 4.0",
            ["cc-by-nd", "cc-by"],
        ),
        ("Alle Rechte vorbehalten.", ["all-rights-reserved"]),
        (
            "This is not licensed under the Apache License, Version 2.0, but under the ISC license.",
            ["isc"],
        ),
        ("Er kam mit Lizenz; submit license fees to the general public.", []),
    ],
)
def test_most_specific_rule_determines_label(text, labels):
    assert detect_license_labels(text) == labels


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.sampled_from(RULES), st.data())
def test_prefilter_has_no_false_negatives(rule, data):
    match = data.draw(st.from_regex(rule.pattern.replace("`", ""), fullmatch=True))
    assert rule.keyword in f" {match} " and re.search(rule.regex, f" {match} ")


def test_overlaps_resolve_by_priority_then_length_then_rule_order():
    rules = [
        LicenseRule(FAMILY, "short", "`a` b"),
        LicenseRule(FAMILY, "long", "`a` b c"),
        LicenseRule(FAMILY, "twin", "a `b` c"),
    ]
    assert detect_license_labels("a b c, a b", LicenseScanner(rules)) == [
        "long",
        "short",
    ]
    assert detect_license_labels(
        "a b c", LicenseScanner([*rules, LicenseRule(NAME, "strong", "b `c`")])
    ) == ["strong"]
    assert detect_license_labels(
        "a b c d e", LicenseScanner([*rules, LicenseRule(NAME, "next", "c d `e`")])
    ) == ["long", "next"]


def test_offsets_are_code_point_indices_into_full_text():
    text = "é🚀 word " * 100_000 + "(Mozilla  Public\nLicense, v. 2.0)."
    [(label, _, _, word_offset, start, end)] = SCANNER.scan(text.encode())[1]
    assert (label, word_offset, text[start:end]) == (
        "mpl-2.0",
        200_000,
        "Mozilla  Public\nLicense, v. 2.0",
    )


def test_watchlist_phrases_are_reported_even_when_overridden_by_a_rule(spark, tmp_path):
    texts = [
        "Not released under the MIT_license: GNU Lesser General Public License",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(queries.license_findings(spark, str(tmp_path))) == [
        (0, 11, 2, 4, 8, "gpl,mit", "gpl,lgpl,mit", 0.6),
        (1, 0, 0, None, None, "", "", 0),
    ]


def test_handles_edge_case_rows(spark):
    word_pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = [
        (doc_id, len(word_pattern.findall((text or "").encode().lower())), [])
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert collect_sorted_tuples(
        scan_licenses(edge_case_documents(spark)), "doc_id", "n_words", "detections"
    ) == sort_nulls_first(expected)
    assert scan_licenses(edge_case_documents(spark).limit(0)).isEmpty()
