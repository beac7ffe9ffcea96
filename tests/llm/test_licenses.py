import random
import re

import pyarrow as pa
import pytest

from stillroom.llm import licenses, queries
from stillroom.llm.licenses import Detection
from stillroom.llm.text import Texts
from tests.helpers import collect_by_key, read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, split_on_punctuation, documents

RULES = licenses.load_default_rules()
SCANNER = licenses.LicenseScanner(RULES)

BSD_TWO_CLAUSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted.
    2. Redistributions in binary form must reproduce the above copyright notice."""
BSD_THIRD_CLAUSE = (
    " 3. No name may be used to endorse or promote products derived from this software."
)

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Released under the MIT licence.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Photo: CC BY-NC-ND 4.0, text: CC BY 4.0": ["cc-by-nc-nd", "cc-by"],
    "under a Creative Commons Attribution-ShareAlike 4.0 International License": [
        "cc-by-sa"
    ],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "GNU Lesser General Public License v3.0": ["lgpl-3"],
    "the GNU Affero General Public License": ["agpl"],
    "Dual licensed: GPLv2 or MPL 2.0": ["gpl-2", "mpl-2"],
    BSD_TWO_CLAUSE_TEXT: ["bsd-2-clause"],
    BSD_TWO_CLAUSE_TEXT + BSD_THIRD_CLAUSE: ["bsd-3-clause"],
    2 * BSD_TWO_CLAUSE_TEXT + BSD_THIRD_CLAUSE: ["bsd-2-clause", "bsd-3-clause"],
    "© 2020. Tous droits réservés.": ["proprietary"],
    "Wir fahren mit dem Zug. The Apache lived there, and my driving license expired. I was cc by mistake.": [],
    "submit licensees": [],
}


@pytest.mark.parametrize("content", NOTICES, ids=range(len(NOTICES)))
def test_notices_get_most_specific_label_with_or_without_prefilter(content):
    _, (notices,) = SCANNER.scan(Texts.of(pa.array([content])))
    assert [label for label, *_ in notices] == NOTICES[content]
    assert notices == SCANNER.notices(
        " ".join(split_on_punctuation(content)), range(len(RULES))
    )


def test_every_keyword_is_one_word():
    assert len(RULES) > 200 and all(
        split_on_punctuation(word) == [word] for rule in RULES for word in rule.keywords
    )


def generate_matching_string(pattern, rng: random.Random) -> str:
    """Generate a random string matching a parsed regular expression, ignoring negative lookaheads."""

    def generate_fragment(opcode, value) -> str:
        match opcode.name:
            case "LITERAL":
                return chr(value)
            case "RANGE":
                return chr(rng.randint(*value))
            case "CATEGORY":
                return "x"
            case "IN":
                return generate_fragment(*rng.choice(value))
            case "SUBPATTERN":
                return generate_matching_string(value[-1], rng)
            case "BRANCH":
                return generate_matching_string(rng.choice(value[1]), rng)
            case "ASSERT_NOT":
                return ""
        return "".join(
            generate_matching_string(value[2], rng)
            for _ in range(rng.randint(value[0], min(value[1], 2)))
        )

    return "".join(generate_fragment(*node) for node in pattern)


def test_every_rule_match_contains_a_rule_keyword():
    rng = random.Random(0)
    samples = (
        (rule, generate_matching_string(re._parser.parse(rule.regex), rng))
        for rule in RULES
        for _ in range(30)
    )
    assert {
        sample
        for rule, sample in samples
        if not set(sample.split()) & set(rule.keywords)
    } == set()


def test_overlaps_are_resolved_by_containment_then_priority():
    inner = Detection(2, 4, 0)
    outer = Detection(0, 5, 7)
    same_span = Detection(0, 5, 8)
    low_priority = Detection(6, 9, 3)
    high_priority = Detection(8, 12, 2)
    disjoint = Detection(12, 13, 9)
    assert licenses.resolve_overlaps(
        [disjoint, low_priority, same_span, inner, high_priority, outer]
    ) == [outer, high_priority, disjoint]


def test_pinned_matches_are_preserved_and_edge_case_rows_have_no_notices(spark):
    rules = licenses.build_pinned_rules({"cc by nc": "pin"}) + RULES
    rows = [*enumerate(EDGE_CASE_TEXTS), *2 * [(None, "é " * 50_000 + "CC-BY-NC-SA")]]
    actual = licenses.find_licenses(
        documents(spark, rows).selectExpr("*", "1 AS notices"), rules
    ).collect()
    assert len(actual) == len(rows) and all(
        row.n_words == len(split_on_punctuation(row.text)) for row in actual
    )
    for row in actual:
        expected = (
            [("pin", 50_000, 50_003), ("cc-by-nc-sa", 50_000, 50_004)]
            if row.doc_id is None
            else []
        )
        assert [notice[:3] for notice in row.notices] == expected


def test_tracked_phrases_in_sample_documents_match_brute_force(spark, tables):
    results_by_id = collect_by_key(queries.license_notices(spark, tables), "doc_id")
    phrases = [
        (phrase.split(), label) for phrase, label in queries.TRACKED_PHRASES.items()
    ]
    for document in read_table_rows(tables, "documents"):
        row, words = results_by_id[document["doc_id"]], split_on_punctuation(
            document["text"]
        )
        matches = {
            i: label
            for i in range(len(words))
            for phrase_words, label in phrases
            if words[i : i + len(phrase_words)] == phrase_words
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])
