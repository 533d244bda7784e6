"""Licence scans of repositories that are made up for the tests."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import rows
from tillsight.llm import licences
from tillsight.llm.licence_templates import APACHE_HEADER, MIT_TEXT, TEMPLATES

FILE_SCHEMA = {
    "doc_id": "long",
    "repository": "string",
    "path": "string",
    "text": "string",
}


def scan_files(spark, files):
    records = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return licences.scan(
        with_conflicting_columns(create_df(spark, records, FILE_SCHEMA))
    )


def format_as_comment(text, prefix):
    words = text.split()
    return "\n".join(
        f"{prefix} {' '.join(words[i : i + 9])}" for i in range(0, len(words), 9)
    )


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = [
        ("A", "free to use and share"),
        ("B", "not free to use"),
        ("C", "share share it"),
    ]
    notices = ["Free to use, free to share", "it is not free", "nothing alike"]

    def count_terms(text):
        words = text.lower().replace(",", "").split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text):
        doc_frequencies = Counter(
            term
            for _, template_text in templates
            for term in count_terms(template_text)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_frequencies[term])))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def find_best_match(text):
        similarities = {
            n: sum(w * compute_tfidf(t)[x] for x, w in compute_tfidf(text).items())
            for n, t in templates
        }
        return max(similarities, key=similarities.get), pytest.approx(
            max(similarities.values())
        )

    notices_df = create_df(
        spark, list(enumerate(notices)), {"notice": "long", "text": "string"}
    )
    actual = rows(
        licences.match_templates(notices_df, templates), "notice", "licence", "score"
    )
    assert actual == [
        (notice_id, *find_best_match(text))
        for notice_id, text in enumerate(notices[:2])
    ]


def test_files_use_own_notice_or_inherit_nearest_licence_file(spark):
    code = "x = 1\n"
    cases = {
        ("a", "LICENSE", f"MIT License\n\nCopyright (c) 2020 A\n\n{MIT_TEXT}"): (
            "MIT",
            "LICENSE",
        ),
        ("a", "main.py", code): ("MIT", "LICENSE"),
        ("a", "./src//deep/x.py", None): ("MIT", "LICENSE"),
        ("a", "src/license.py", code): ("MIT", "LICENSE"),
        ("a", "src/y.py", f"{format_as_comment(APACHE_HEADER, '#')}\n{code}"): (
            "Apache-2.0",
            "src/y.py",
        ),
        ("a", "y.c", f"/*\n{format_as_comment(APACHE_HEADER, '')} */ int y;"): (
            "Apache-2.0",
            "y.c",
        ),
        (
            "a",
            "y.txt",
            f"Notes\n\n{format_as_comment(MIT_TEXT, '')}\n\n{generate_text(1, 900)}",
        ): ("MIT", "y.txt"),
        ("a", "lib/COPYING.md", "Licensed under CC BY-SA 4.0."): (
            "CC-BY-SA-4.0",
            "lib/COPYING.md",
        ),
        ("a", "lib/sub/z.py", "# check the license plate"): (
            "CC-BY-SA-4.0",
            "lib/COPYING.md",
        ),
        ("a", "library/z.py", ""): ("MIT", "LICENSE"),
        ("a", "odd/LICENCE", None): ("NOASSERTION", "odd/LICENCE"),
        ("a", "odd/z.py", code): ("NOASSERTION", "odd/LICENCE"),
        ("a", None, code): (None, None),
        ("a", None, "// SPDX-License-Identifier: GPL-2.0"): ("GPL-2.0", None),
        ("b", "main.py", code): (None, None),
        ("b", "n", "Copyright 2020 All rights reserved."): (
            "LicenseRef-All-Rights-Reserved",
            "n",
        ),
        (None, "LICENSE-MIT", "Released under the MIT License."): (
            "MIT",
            "LICENSE-MIT",
        ),
        (None, "LICENSE-APACHE", APACHE_HEADER): ("Apache-2.0", "LICENSE-APACHE"),
        (None, "main.py", code): ("Apache-2.0", "LICENSE-APACHE"),
    }
    result_df = scan_files(spark, cases)
    actual = rows(result_df, "doc_id", "licence", "licence_path", "origin")
    assert [row[1:3] for row in actual] == list(cases.values())
    assert [actual[n][3] for n in (0, 1, 4, 14)] == [
        "licence_file",
        "inherited",
        "notice",
        "none",
    ]
    assert not uses_python_udf(result_df)


def test_each_template_matches_its_own_licence(spark):
    files = [
        ("r", f"{n}.js", format_as_comment(text, "//"))
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = rows(scan_files(spark, files), "doc_id", "licence")
    assert [licence for _, licence in actual] == [licence for licence, _ in TEMPLATES]


def test_detects_notices_anywhere_in_long_and_duplicate_files(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    filler = generate_text(1, 100_000)
    text = (
        f"{format_as_comment(filler, '#')}\n/* {'* ' * 100_000}*/\n{notice}\n{filler}"
    )
    duplicates_df = create_df(
        spark, [(None, "r", "a/" * 200 + "f", text)] * 2, FILE_SCHEMA
    )
    assert (
        rows(licences.scan(duplicates_df), "doc_id", "licence")
        == [(None, "GPL-3.0")] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_files(spark, []).count() == 0
