"""Tests for licence scanning on synthetic file trees, with cosine similarities checked against a reference."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from cityhum.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNRECOGNISED,
    license_templates,
)
from cityhum.llm.licenses import match_passages, scan_licenses
from tests.llm.support import generate_text, table
from tests.support import get_physical_plan, collect_sorted_rows

APACHE_HEADER = """# Copyright 2026 Example Ltd. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
LGPL_HEADER = """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */"""
BSD_TEXTS = {
    name: text.replace(". ", ".\n\n")
    for name, text in license_templates()
    if text.startswith("Redistr")
}
NOTICES = [
    (APACHE_HEADER, "Apache-2.0"),
    (LGPL_HEADER, "LGPL-2.1"),
    *(
        (f"Copyright Example. All rights reserved.\n\n{text}", name)
        for name, text in BSD_TEXTS.items()
    ),
    ("// SPDX-License-Identifier: MPL-2.0\nint x;", "MPL-2.0"),
    (f"{generate_text(0, 30_000)}\nReleased under the MIT Licence.", "MIT"),
    (
        f"{generate_text(1)} Licensed under CC BY-NC 4.0. {generate_text(2)}",
        "CC-BY-NC-4.0",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
    ),
    ("Copyright (c) 2020 Jane Doe, licensed under the MIT License.", "MIT"),
    ("© 2019-2021 Example Holdings released under the ISC License", "ISC"),
    ("<!-- SPDX-License-Identifier: MIT OR Apache-2.0-->", "MIT OR Apache-2.0"),
    ("# SPDX-License-Identifier: EPL-2.0", "EPL-2.0"),
    (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.",
        "CC-BY-NC-3.0",
    ),
    ("Licensed under the Apache License, Version 1.1.", UNRECOGNISED),
    (
        "All rights reserved.\nDistributed under the terms of the Made-Up Community Licence.",
        UNRECOGNISED,
    ),
    ("ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED),
    ("She lost her driving licence and asked for permission to take the bus.", None),
    ("", None),
    (None, None),
]


def make_files_df(spark, rows):
    return table(spark, rows, path=pa.string(), text=pa.string())


def test_detects_notices_anywhere_in_text_without_python_udfs(spark):
    scanned_df = scan_licenses(
        make_files_df(
            spark, [(f"{i:02d}.txt", text) for i, (text, _) in enumerate(NOTICES)]
        )
    )
    assert [name for _, name in collect_sorted_rows(scanned_df, "path", "license")] == [
        name for _, name in NOTICES
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(scanned_df)
    )


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    mit_notice = "The MIT License"
    isc_notice = "Distributed under the ISC License"
    cases = [
        ("a/LICENSE", mit_notice, "MIT", "own", "a/LICENSE"),
        ("a/x.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/x.py", None, "MIT", "inherited", "a/LICENSE"),
        ("./a//b/c/d/deep.py", "", "MIT", "inherited", "a/LICENSE"),
        ("a/b/own.py", APACHE_HEADER, "Apache-2.0", "own", "a/b/own.py"),
        ("a/b/license.py", "pass", "MIT", "inherited", "a/LICENSE"),
        ("a/vendor/Copying.txt", isc_notice, "ISC", "own", "a/vendor/Copying.txt"),
        (
            "a/vendor/LICENSE-OTHER",
            "Ask first.",
            UNRECOGNISED,
            "own",
            "a/vendor/LICENSE-OTHER",
        ),
        ("a/vendor/z/y.py", "", "ISC", "inherited", "a/vendor/Copying.txt"),
        ("a/closed/LICENCE.md", None, UNRECOGNISED, "own", "a/closed/LICENCE.md"),
        ("a/closed/y.py", "", UNRECOGNISED, "inherited", "a/closed/LICENCE.md"),
        ("ab/x.py", "", None, "none", None),
        ("", "", None, "none", None),
        (None, "", None, "none", None),
        (None, mit_notice, "MIT", "own", None),
    ]
    files_df = make_files_df(spark, [row[:2] for row in cases]).selectExpr(
        "*", "'mine' AS folder", "'old' AS license"
    )
    scanned_df = scan_licenses(files_df)
    assert scanned_df.columns == [
        "path",
        "folder",
        "license",
        "origin",
        "license_path",
        "similarity",
    ]
    assert Counter(collect_sorted_rows(scanned_df.drop("similarity"))) == Counter(
        (path, "mine", *expected) for path, _, *expected in cases
    )


def test_custom_templates_match_exact_text_and_ties_resolve_to_max_value(spark):
    license_text = "Do what you want with it.\n\nJust buy me a beer if we meet."
    templates = [
        ("Beer", license_text),
        ("Twin-A", "Share alike."),
        ("Twin-B", "Share alike."),
        ("Zero", "No strings."),
    ]
    cases = [
        ("a/LICENSE", license_text, "Beer", "a/LICENSE"),
        (
            "b/notes.txt",
            f"{generate_text(0)}\n\n{license_text}\n\n{generate_text(1)}",
            "Beer",
            "b/notes.txt",
        ),
        ("c/COPYING", "No strings.", "Zero", "c/COPYING"),
        ("c/LICENSE", "No strings.", "Zero", "c/LICENSE"),
        ("c/LICENSE.md", "Share alike.", "Twin-B", "c/LICENSE.md"),
        ("c/x.py", "", "Zero", "c/LICENSE"),
    ]
    scanned_df = scan_licenses(
        make_files_df(spark, [row[:2] for row in cases]), templates, threshold=1.0
    )
    assert collect_sorted_rows(scanned_df, "path", "license", "license_path") == [
        (path, *expected) for path, _, *expected in cases
    ]


def test_passage_pruning_has_no_false_negatives(spark):
    templates = [
        ("A", "use it use it freely"),
        ("B", "do not use it"),
        ("C", "use use use"),
    ]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("use it freely do not u v w x y z".split(), k=i % 9 + 1))
        for i in range(900)
    ]
    passages_df = table(
        spark,
        [(str(i), text) for i, text in enumerate(texts)],
        passage=pa.string(),
        text=pa.string(),
    )
    scanned_df = scan_licenses(
        passages_df.withColumnRenamed("passage", "path"), templates, 0.5
    ).where("origin = 'own'")
    expected = collect_sorted_rows(
        match_passages(passages_df, templates, 0.5).drop("evidence")
    )
    assert (
        collect_sorted_rows(scanned_df, "path", "license", "similarity") == expected
        and len(expected) > 30
    )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_files_df(spark, [])).count() == 0


def test_cosine_similarities_match_reference_tfidf(spark):
    templates = [
        ("A", "use it use it freely"),
        ("B", "do not use it"),
        ("C", "share alike"),
    ]
    passages = [
        "please use it freely",
        "do not share it",
        "alike",
        "nothing in common",
        "...",
    ]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def compute_normalized_tfidf(text: str) -> dict:
        inverse_doc_freq = {
            term: 4
            / (1 + sum(term in count_terms(template) for _, template in templates))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(inverse_doc_freq[term]))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text: str) -> tuple:
        passage_vector = compute_normalized_tfidf(text)
        cosine, name = max(
            (
                sum(
                    passage_vector.get(t, 0) * w
                    for t, w in compute_normalized_tfidf(template).items()
                ),
                n,
            )
            for n, template in templates
        )
        return name, pytest.approx(cosine, abs=1e-6)

    passages_df = table(
        spark, [*enumerate(passages)], passage=pa.int32(), text=pa.string()
    )
    matches_df = match_passages(passages_df, templates, 0.01)
    assert collect_sorted_rows(matches_df.drop("evidence")) == [
        (passage_id, *find_best_match(text))
        for passage_id, text in enumerate(passages[:3])
    ]
