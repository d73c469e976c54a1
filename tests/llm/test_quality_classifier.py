import math
from collections import Counter

import pytest

from bounceback.llm.expressions import text_or_empty
from bounceback.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    text_statistics,
)
from bounceback.operators.frames import literal_frame
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    count_records_by,
)
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sparse_ensemble_learns_conjunction_and_generalizes_to_unseen_texts(spark):
    # Only texts that are both short and uppercase are labelled low quality.
    texts = [
        (str.upper if n % 2 else str)(generate_prose(10 + n % 100, n))
        for n in range(700)
    ]
    true_labels = [int(not (n % 2 and n % 100 < 50)) for n in range(700)]
    label_rows = [(100 + n, label) for n, label in enumerate(true_labels[:500])] + [
        (None, 1),
        (1, None),
        (7, 0),
        (7, 1),
        (4, 5),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    docs_df = make_documents_df(
        spark, rows, (*CONFLICTING_COLUMNS, "score", "label", "features", "statistics")
    )
    ensemble = fit_rule_ensemble(
        docs_df,
        literal_frame(spark, label_rows * 2, LABELS_SCHEMA),
        trees=10,
        penalty=0.02,
    )
    result = collect_records(ensemble.score(docs_df))
    assert count_records_by(result, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    assert all(0 < row["score"] < 1 for row in result)
    scores = {row["doc_id"]: row["score"] for row in result}
    assert scores[1] == scores[2]
    assert (
        sum((scores[100 + n] > 0.5) == true_labels[n] for n in range(500, 700)) >= 196
    )
    assert len(ensemble.weighted_rules) < 25 and any(
        len(rule) > 1 for _, rule in ensemble.weighted_rules
    )


def test_statistics_match_brute_force(spark, sample_texts):
    rows = make_edge_case_rows() + list(sample_texts.items())
    statistics_df = make_documents_df(spark, rows).select(
        "doc_id", text_statistics(text_or_empty()).alias("all")
    )
    expected = [(row[0], *brute_force.text_statistics(row[1] or "")) for row in rows]
    assert_same_rows(collect_rows(statistics_df.select("doc_id", "all.*")), expected)


def test_log_odds_equal_intercept_plus_matching_rule_weights(spark):
    long_without_symbols = (
        Condition("words", True, 2.0),
        Condition("symbols_per_word", False, 0.0),
    )
    ensemble = RuleEnsemble(
        -1.0,
        ((3.0, long_without_symbols), (-0.5, (Condition("word_length", False, 1.0),))),
    )
    rows = collect_records(
        ensemble.score(
            make_documents_df(
                spark, enumerate(["aa bb cc", "a b c", "aa bb", "aa bb c#", None])
            )
        )
    )
    log_odds = [
        math.log(score / (1 - score))
        for _, score in sorted(count_records_by(rows, "doc_id", "score"))
    ]
    assert log_odds == pytest.approx([2.0, 1.5, -1.0, -1.0, -1.5])
    assert (
        str(ensemble).splitlines()[1] == "+3.000 if words > 2 and symbols_per_word <= 0"
    )


def test_single_class_fit_returns_smoothed_prior_of_capped_sample(spark):
    docs_df = make_documents_df(spark, [(n, generate_prose(9, n)) for n in range(20)])
    ensemble = fit_rule_ensemble(
        docs_df,
        literal_frame(spark, [(n, 1) for n in range(20)], LABELS_SCHEMA),
        most_fit_rows=3,
    )
    assert ensemble == RuleEnsemble(math.log(4))


def test_empty_input_returns_zero_intercept_and_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    ensemble = fit_rule_ensemble(empty_df, literal_frame(spark, [], LABELS_SCHEMA))
    assert (
        ensemble == RuleEnsemble(0.0)
        and collect_records(ensemble.score(empty_df)) == []
    )
