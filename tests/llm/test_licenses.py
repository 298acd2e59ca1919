"""Test the license signature rules and the resolution of overlapping detections."""

import re

import pytest

from panelworks.llm.license_rules import default_rules, parse_rules
from panelworks.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, by_id, documents

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GPLv3, or else the BSD 3-Clause License": ["bsd-3-clause", "gpl-3.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "Tous droits réservés.": ["proprietary"],
    "This is not licensed under the MIT license.": [],
    "It is not in the public domain.": [],
    "Permit license; mit licenses; er kam mit einer Lizenz": [],
    "": [],
}


def brute_force_detections(text, rules) -> list[tuple]:
    normalized = "".join(f" {word}" for word in brute_force.normalized_words(text))
    matches = sorted(
        (
            normalized.count(" ", 0, m.start()),
            -normalized.count(" ", 0, m.end()),
            -rule.priority,
            rule_idx,
        )
        for rule_idx, rule in enumerate(rules)
        for m in re.finditer(rf" (?:{rule.pattern})(?!\S)", normalized, re.ASCII)
    )
    return [
        (
            start,
            -neg_end,
            rules[rule_idx].label,
            not any(e <= neg_end and r <= rank for _, e, r, _ in matches[:i]),
        )
        for i, (start, neg_end, rank, rule_idx) in enumerate(matches)
    ]


def test_notices_get_their_most_specific_label(spark):
    rows = by_id(scan_licenses(documents(spark, list(NOTICES))))
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert all((row.license_score > 0) == bool(row.licenses) for row in rows)


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    rules = default_rules()
    rng = TextGenerator(3).random
    rule_examples = [
        re.sub(r"\(\?:([^|()]*)[^()]*\)\??|\[(.).]", r"\1\2", x.pattern) for x in rules
    ]
    texts = [" ".join(rng.choices([*NOTICES, *rule_examples], k=25)) for _ in range(40)]
    for row in scan_licenses(documents(spark, texts)).collect():
        actual = [(x.first_word, x.end_word, x.label, x.stands) for x in row.detections]
        assert actual == brute_force_detections(row.text, rules)


@pytest.mark.parametrize(
    ("listing", "labels"),
    [
        ("outer name b a b c \n inner name b b", ["outer"]),
        ("outer name b a b c \n inner tag b b", ["inner", "outer"]),
        ("second name b a b \n first name b a b", ["second"]),
        ("left tag b a b \n right name b b c", ["left", "right"]),
    ],
)
def test_overlaps_resolve_by_containment_priority_and_rule_order(
    spark, listing, labels
):
    scanned_df = scan_licenses(documents(spark, ["A, b-c"]), parse_rules(listing))
    assert scanned_df.first().licenses == labels


def test_default_rule_count_and_patterns_contain_keywords():
    rules = default_rules()
    assert len(rules) > 200
    assert [x for x in rules if not re.search(rf"\b{x.keyword}\b", x.pattern)] == []
