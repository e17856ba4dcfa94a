import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm import queries
from shoptide.llm.license_rules import RULES, Rule
from shoptide.llm.licenses import scan_licenses
from tests.llm.support import make_documents, folded_words, random_text
from tests.support import query_duckdb, assert_rows_equal, collect_sorted_rows

LICENSE_NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "the GNU General\n * Public License": ["gpl"],
    "Photo: CC BY-NC-SA 4.0, https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa-4.0"
    ],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "MIT License. All rights reserved.": ["all-rights-reserved", "mit"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Submit license plates; an Apache helicopter; émit license; mit licenses; MİT license": [],
}


def test_notices_get_most_specific_label(spark):
    result_df = scan_licenses(make_documents(spark, enumerate(LICENSE_NOTICES))).select(
        "doc_id", "labels"
    )
    assert collect_sorted_rows(result_df) == list(enumerate(LICENSE_NOTICES.values()))


def test_containment_and_priority_resolve_overlaps(spark):
    patterns = {
        "inner": "b c",
        "first": "d e",
        "twin": "d e",
        "outer": "a b c d",
        "later": "e f",
    }
    rules = [Rule(label, pattern[0], pattern) for label, pattern in patterns.items()]
    docs_df = make_documents(
        spark, enumerate(["a b c d", "d e f", "a b c d e", "b c e f"])
    )
    actual = collect_sorted_rows(
        scan_licenses(docs_df, rules).select("doc_id", "labels")
    )
    assert actual == list(
        enumerate([["outer"], ["first"], ["first"], ["inner", "later"]])
    )


def test_prefiltered_rules_match_exhaustive_scan(spark):
    examples = set()
    for rule in RULES:
        strategy = st.from_regex(rule.pattern.replace("[^ ]+", "x"), fullmatch=True)
        settings(max_examples=4, database=None, derandomize=True)(
            given(strategy)(lambda text: examples.add(text))
        )()
    texts = [f"Before: {example}. After." for example in sorted(examples)]
    compiled_rules = [(rule, re.compile(f" (?:{rule.pattern})(?= )")) for rule in RULES]

    expected, matched_rules = [], set()
    for doc_id, text in enumerate(texts):
        normalized = f" {b' '.join(folded_words(text)).decode()} "
        for rule, match in (
            (rule, match)
            for rule, regex in compiled_rules
            for match in regex.finditer(normalized)
        ):
            expected.append(
                (
                    doc_id,
                    *(normalized.count(" ", 0, offset) for offset in match.span()),
                    rule.label,
                )
            )
            matched_rules.add(rule)
    assert len(matched_rules) == len(RULES) > 400
    detections_df = scan_licenses(make_documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(detections)"
    )
    assert collect_sorted_rows(
        detections_df.select("doc_id", "start", "end", "label")
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        (3, "gnu"),
        (4, "MIT License"),
        (4, "MIT License"),
        (4, "none"),
    ]
    rows += [(5, f"{random_text(1, 200_000)} mit license"), (6, "CC-BY " * 20_000)]
    result_df = scan_licenses(make_documents(spark, rows))
    assert collect_sorted_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "array_max(detections.start)", "labels", "score"
        )
    ) == [
        *[
            (None, 2, 0, ["cc-by"], 0.7),
            (1, 0, None, [], 0),
            (2, 0, None, [], 0),
            (3, 1, None, [], 0),
        ],
        *[(4, 1, None, [], 0), (4, 2, 0, ["mit"], 0.6), (4, 2, 0, ["mit"], 0.6)],
        *[(5, 200_002, 200_000, ["mit"], 0.6), (6, 40_000, 39_998, ["cc-by"], 0.7)],
    ]
    assert collect_sorted_rows(scan_licenses(make_documents(spark, []))) == []


def test_corpus_license_mentions_match_reference_sql(spark, corpus_dir):
    expected = query_duckdb(
        corpus_dir, queries.LICENSE_FAMILY_MENTIONS_SQL, ["documents"]
    )
    result_df = queries.license_mentions(spark, corpus_dir)
    assert_rows_equal(result_df.select(*expected.column_names), expected)
    mentions = collect_sorted_rows(
        result_df.where("n_base > 0").select("base_labels", "labels")
    )
    assert mentions and all(
        set(base_labels.split(",")) <= set(all_labels.split(","))
        for base_labels, all_labels in mentions
    )
