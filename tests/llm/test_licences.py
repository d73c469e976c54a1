import random
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from bounceback.llm.licence_templates import TEMPLATES, Template
from bounceback.llm.licences import scan_licences
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    count_records_by,
)

# Licence texts shipped with Debian, keyed by file name. The Artistic licence has no template.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
FULL_LICENCE_TEXTS = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
    "Artistic": None,
}
NOTICES = {
    "Licensed under the Eclipse Public License, Version 2.0.": None,
    "This work is licensed under the Eclipse Public License, Version 2.0.": None,
    "This work is licensed under the Apache License, Version 1.1.": None,
    "This work is licensed under CC BY-NC 3.0.": None,
    "All rights reserved. Licensed under the Eclipse Public License, Version 2.0.": None,
    "SPDX-License-Identifier:": None,
    "SPDX-License-Identifier: MIT-0": None,
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": None,
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "Distributed under the GNU Lesser General Public License v3.0.": "LGPL-3.0",
}


def find_best_match(row: dict, templates: list[Template]) -> tuple:
    """Return the match with the highest Dice coefficient, breaking ties by largest template bigram set."""
    bigram_counts = {
        template.licence: len(set(pairwise(template.text.split())))
        for template in templates
    }
    matches = (tuple(match.values()) for match in row["licences"])
    return min(
        matches,
        key=lambda match: (-match[1], -bigram_counts[match[0]], match[0]),
        default=(None, None),
    )


def run_licence_scan(spark, texts, **options) -> list[dict]:
    rows = collect_records(
        scan_licences(make_documents_df(spark, enumerate(texts)), **options)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def test_detects_every_template_embedded_in_text(spark):
    rows = run_licence_scan(
        spark,
        [
            f"{generate_prose(300, 1)}\n\n{template.text}\n\n{generate_prose(300, 2)}"
            for template in TEMPLATES
        ],
    )
    assert [(row["licence"], row["dice"]) for row in rows] == [
        (template.licence, 1.0) for template in TEMPLATES
    ]


@pytest.mark.parametrize(("gap", "width"), [("\n", 40), ("\n", 120), (". ", 10_000)])
def test_detects_licence_without_surrounding_blank_lines(spark, gap, width):
    wrapped_texts = (
        textwrap.fill(template.text, width, break_long_words=False)
        for template in TEMPLATES
    )
    rows = run_licence_scan(
        spark,
        [
            gap.join([generate_prose(600, 1), text, generate_prose(600, 2)])
            for text in wrapped_texts
        ],
    )
    assert [row["licences"] for row in rows] == [
        [{"licence": template.licence, "dice": 1.0}] for template in TEMPLATES
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system has no folder of licence texts"
)
def test_identifies_full_licence_files(spark):
    rows = run_licence_scan(
        spark, [(SYSTEM_LICENCES / name).read_text() for name in FULL_LICENCE_TEXTS]
    )
    assert (
        dict(zip(FULL_LICENCE_TEXTS, (row["licence"] for row in rows), strict=True))
        == FULL_LICENCE_TEXTS
    )
    assert {match["licence"] for row in rows for match in row["licences"][1:]} == {
        "LicenseRef-All-Rights-Reserved"
    }


def test_unknown_licence_does_not_match_similar_template(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    )
    expected = NOTICES | {"\n".join(mit_text.split("\n\n")[::2]): None}
    assert {
        row["text"]: row["licence"] for row in run_licence_scan(spark, expected)
    } == expected


def test_detects_all_adjacent_and_repeated_licences(spark):
    multiline_templates = [template for template in TEMPLATES if "\n" in template.text]
    adjacent_text = "\n".join(
        [
            "All rights reserved.",
            *(template.text.replace("\n\n", "\n") for template in multiline_templates),
        ]
    )
    repeated_text = (
        "Released under the MIT License.\n" * 5000 + "Released under\nthe ISC License."
    )
    rows = run_licence_scan(spark, [adjacent_text, repeated_text])
    adjacent_matches, repeated_matches = (
        {match["licence"]: match["dice"] for match in row["licences"]} for row in rows
    )
    assert adjacent_matches == dict.fromkeys(
        [
            "LicenseRef-All-Rights-Reserved",
            *(template.licence for template in multiline_templates),
        ],
        1.0,
    )
    assert repeated_matches == {"MIT": 1.0, "ISC": 1.0}


def test_finds_best_match_across_all_line_spans(spark):
    rng = random.Random(5)

    def generate_line(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("abcdefghij", k=rng.randint(min_words, max_words)))

    templates = [Template(f"L{n}", generate_line(4, 12)) for n in range(5)]
    template_bigrams = [
        (set(pairwise(template.text.split())), template.licence)
        for template in templates
    ]
    documents = [
        [generate_line(0, 3) for _ in range(rng.randint(1, 30))] for _ in range(300)
    ]

    def find_expected_match(lines: list[str]) -> tuple:
        span_bigrams = [
            set(pairwise(" ".join(lines[i:j]).split()))
            for j in range(len(lines) + 1)
            for i in range(j)
        ]
        neg_score, _, licence = min(
            (-2 * len(a & b) / (len(a) + len(b)), -len(b), name)
            for a in span_bigrams
            for b, name in template_bigrams
        )
        return (licence, -neg_score) if -neg_score >= 0.5 else (None, None)

    expected = list(map(find_expected_match, documents))
    assert 30 < expected.count((None, None)) < 270
    rows = run_licence_scan(
        spark, map("\n".join, documents), templates=templates, threshold=0.5
    )
    assert [find_best_match(row, templates) for row in rows] == expected


def test_detection_tolerates_formatting_copyright_holders_and_small_edits(spark):
    mit_text = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    )
    # The copyright holder is fictitious, and the licence text is intentionally modified.
    header = (
        "Copyright (c) 2019 Example Ltd.\n\n"
        + mit_text.replace("free of charge", "gratis").upper()
    )
    commented_header = textwrap.indent(header, " * ", lambda _: True)
    texts = [
        f"/*\n{commented_header}\n */\n\n{generate_prose(900, 1)}",
        f"{generate_prose(50, 1)} Released under the MIT licence. {generate_prose(50, 2)}\nLicensed under CC BY-NC 4.0.",
        "Copyright 2020 Example Ltd, all rights reserved",
        "The MIT campus lies under the clouds, and all rights of way are reserved.",
    ]
    edited_row, multi_licence_row, reserved_row, unmatched_row = run_licence_scan(
        spark, texts
    )
    assert edited_row["licence"] == "MIT" and 0.95 < edited_row["dice"] < 1
    assert {match["licence"] for match in multi_licence_row["licences"]} == {
        "MIT",
        "CC-BY-NC-4.0",
    }
    assert reserved_row["licence"] == "LicenseRef-All-Rights-Reserved"
    assert (
        unmatched_row["licence"],
        unmatched_row["dice"],
        unmatched_row["licences"],
    ) == (None, None, [])


def test_size_filter_has_no_false_negatives(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(2, 30))) for _ in range(330)]
    templates = [Template(f"L{n:02}", text) for n, text in enumerate(texts[:30])]

    def find_expected_match(text: str) -> tuple:
        text_bigrams = set(pairwise(text.split()))
        template_bigrams = [
            (set(pairwise(template.text.split())), template.licence)
            for template in templates
        ]
        neg_score, _, licence = min(
            (
                -2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams)),
                -len(bigrams),
                name,
            )
            for bigrams, name in template_bigrams
        )
        return (licence, -neg_score) if -neg_score >= 0.6 else (None, None)

    expected = list(map(find_expected_match, texts[30:]))
    assert 50 < expected.count((None, None)) < 250
    rows = run_licence_scan(spark, texts[30:], templates=templates, threshold=0.6)
    assert [find_best_match(row, templates) for row in rows] == expected


def test_finds_no_licences_in_edge_case_rows_or_empty_input(spark):
    result = collect_records(
        scan_licences(make_documents_df(spark, make_edge_case_rows()))
    )
    assert count_records_by(result, "doc_id", "text", "licence") == Counter(
        (*row[:2], None) for row in make_edge_case_rows()
    )
    assert run_licence_scan(spark, []) == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        run_licence_scan(spark, [], templates=[Template("X", "free")])
