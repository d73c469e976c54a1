import random
from collections import Counter

from bounceback.llm.quality_rules import apply_quality_rules
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    count_records_by,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def run_quality_rules(spark, *texts: str) -> list[dict]:
    return sorted(
        collect_records(
            apply_quality_rules(make_documents_df(spark, enumerate(texts)))
        ),
        key=lambda row: row["doc_id"],
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "a\n", "é#\v", "\n", "  "]
    rows = (
        make_edge_case_rows()
        + [(n, "".join(rng.choices(fragments, k=n))) for n in range(10, 200)]
        + [(9, "x " * 200_000)]
    )
    result = collect_records(
        apply_quality_rules(
            make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "KEPT", "n_words"))
        )
    )
    assert count_records_by(result, "doc_id", *METRIC_COLUMNS) == Counter(
        (row[0], *compute_quality_metrics(row[1])) for row in rows
    )
    assert not any(row["kept"] for row in result if row["base_failed"])
    assert {row["clean_text"] for row in result if not row["text"]} == {""}
    assert "KEPT" not in result[0]


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    body = [
        generate_prose(200, 1),
        "",
        f"{generate_prose(40, 2)} Their privacy policy was long.",
        'She said "yes."',
        generate_prose(20, 3)[:-1],
    ]
    navigation = ["Home | News | Sport | Weather", "« Back to top »"]
    boilerplate = ["© 2020 Example. All Rights Reserved."]
    punctuation = ["A heading", "BUY!! NOW!! CHEAP!!", "### *** $$$ deal."]
    [row] = run_quality_rules(
        spark,
        "\n".join([*navigation, *body[:3], *punctuation, *body[3:], *boilerplate]),
    )
    assert (
        row["n_navigation_lines"],
        row["n_boilerplate_lines"],
        row["n_punctuation_lines"],
    ) == (2, 1, 3)
    assert row["clean_text"] == "\n".join(body) and row["kept"]


def test_rejects_documents_just_past_each_threshold(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(chr(0x4E00 + n) + "." for n in range(count))

    repeated_text = "a b c d e f g h i. " * 2
    rows = run_quality_rules(
        spark,
        *(
            f"{make_distinct_words(35)}\n{'x' * n_removed_chars}"
            for n_removed_chars in (30, 31)
        ),
        *(make_distinct_words(n_words) for n_words in (20, 19)),
        *(
            repeated_text + make_distinct_words(n_distinct_words)
            for n_distinct_words in (42, 41)
        ),
    )
    assert [row["kept"] for row in rows] == [True, False] * 3
    assert [row["base_failed"] for row in rows] == [
        False,
        False,
        False,
        True,
        False,
        True,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark) == []
