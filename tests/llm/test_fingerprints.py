import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bounceback.llm.fingerprints import (
    format_fingerprint,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    count_records_by,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    collect_rows,
    override_settings,
)

TEXTS = [generate_prose(30 + 7 * n, n) for n in range(100)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        make_documents_df(spark, enumerate(TEXTS)),
        math.log(100 / 20.5),
        math.log(100 / 1.5),
    )


def get_terms_in_frequency_band(texts: list[str]) -> list[set[str]]:
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text))
    )
    return [
        {
            term
            for term in re.findall(r"\w+", text.lower())
            if 2 <= doc_freqs[term] <= 20
        }
        for text in texts
    ]


def test_signatures_depend_only_on_term_set_in_frequency_band(spark, lexicon):
    [terms] = get_terms_in_frequency_band(TEXTS[9:10])
    texts = [
        TEXTS[9],
        " ".join(sorted(terms)).upper() + ", typoo!",
        " ".join(sorted(terms)[1:]),
    ]
    rows = collect_records(
        fingerprint_documents(
            make_documents_df(spark, enumerate(texts)), lexicon
        ).orderBy("doc_id")
    )
    assert lexicon.size == len(set().union(*get_terms_in_frequency_band(TEXTS)))
    assert [row["n_terms"] for row in rows] == list(
        map(len, get_terms_in_frequency_band(texts))
    )
    original, reworded, shortened = (row["signatures"] for row in rows)
    assert original == reworded and original[0] != shortened[0]
    assert 2 <= sum(a != b for a, b in zip(original, shortened, strict=True)) <= 5


def test_edited_text_is_more_similar_than_unrelated_text(spark, lexicon):
    def compute_signatures(texts: list[str], column_name: str):
        docs_df = make_documents_df(spark, enumerate(texts), extra=())
        return fingerprint_documents(docs_df, lexicon).select(
            "doc_id", F.col("signatures").alias(column_name)
        )

    edited_texts = [
        text[: len(text) * 4 // 5] + " " + generate_prose(len(text) // 25, 500 + n)
        for n, text in enumerate(TEXTS)
    ]
    joined_df = (
        compute_signatures(TEXTS, "own")
        .join(compute_signatures(edited_texts, "edited"), "doc_id")
        .join(compute_signatures(TEXTS[1:], "other"), "doc_id")
    )
    similarities_df = joined_df.select(
        *(
            fingerprint_similarity(F.col("own"), F.col(name))
            for name in ("own", "edited", "other")
        )
    )
    self_scores, edited_scores, unrelated_scores = np.array(
        collect_rows(similarities_df)
    ).T
    assert (
        set(self_scores) == {1.0}
        and (edited_scores > unrelated_scores).all()
        and unrelated_scores.mean() < 0.05
    )
    assert (
        0.45 < edited_scores[:30].mean() < 0.7
        and 0.45 < edited_scores[-30:].mean() < 0.7
    )


def compute_group_similarities(spark, lexicon, *groups: list[str]) -> np.ndarray:
    """Return element-wise fingerprint similarities between the first group and each remaining group."""
    rows = [
        (doc_id, text, str(n))
        for n, texts in enumerate(groups)
        for doc_id, text in enumerate(texts)
    ]
    group_names = [str(n) for n in range(len(groups))]
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, rows, extra=()), lexicon
    )
    pivoted_df = (
        fingerprints_df.groupBy("doc_id")
        .pivot("lang", group_names)
        .agg(F.first("signatures"))
    )
    return np.array(
        collect_rows(
            pivoted_df.select(
                *(
                    fingerprint_similarity(F.col("0"), F.col(name))
                    for name in group_names[1:]
                )
            )
        )
    ).T


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    docs_df = make_documents_df(spark, enumerate(TEXTS + TEXTS[50:51] * 50))
    rebuilt_lexicon = build_lexicon(docs_df, math.log(100 / 20.5), math.log(100 / 1.5))
    assert sorted(collect_rows(rebuilt_lexicon.terms)) == sorted(
        collect_rows(lexicon.terms)
    )


@pytest.mark.parametrize("copies", [100, 600])
def test_near_duplicates_remain_similar_in_heavily_duplicated_corpus(spark, copies):
    unrelated_texts = [generate_prose(400, n, vocabulary=100_000) for n in range(200)]
    words = generate_prose(400, 999, vocabulary=100_000).split()
    # Synthetic near-duplicates: each replaces one word with a word from another text.
    replacements = (
        (n % 400, unrelated_texts[n % 200].split()[n // 2]) for n in range(copies)
    )
    variants = [
        " ".join([*words[:index], word, *words[index + 1 :]])
        for index, word in replacements
    ]
    lexicon = build_lexicon(
        make_documents_df(spark, enumerate(unrelated_texts + variants))
    )

    def replace_suffixes(texts: list[str]) -> list[str]:
        return [
            " ".join(text.split()[:300] + unrelated_texts[n].split()[:100])
            for n, text in enumerate(texts)
        ]

    sample = variants[:50]
    variant_scores, edited_scores, unrelated_scores = compute_group_similarities(
        spark,
        lexicon,
        sample,
        variants[-50:],
        replace_suffixes(sample),
        unrelated_texts[:50],
    )
    [baseline_scores] = compute_group_similarities(
        spark, lexicon, unrelated_texts[100:], replace_suffixes(unrelated_texts[100:])
    )
    assert variant_scores.mean() > 0.85 and unrelated_scores.mean() < 0.05
    assert baseline_scores.mean() > 0.3 and edited_scores.mean() == pytest.approx(
        baseline_scores.mean(), abs=baseline_scores.std()
    )
    assert (edited_scores > unrelated_scores).all()


def test_near_duplicates_remain_similar_regardless_of_lexicon_term_count(
    spark, lexicon
):
    doc_freqs = Counter(
        term for text in TEXTS for term in sorted(set(re.findall(r"\w+", text)))
    )
    frequent_terms = [term for term, _ in doc_freqs.most_common(100)]
    lexicon_terms = sorted(set().union(*get_terms_in_frequency_band(TEXTS)))
    texts = [" ".join(frequent_terms + lexicon_terms[:n]) for n in range(80)]
    added_term_scores, typo_scores = compute_group_similarities(
        spark, lexicon, texts[:-1], texts[1:], [f"{text} typoo" for text in texts[:-1]]
    )
    assert (
        added_term_scores.min() > 0.75
        and typo_scores.min() > 0.9
        and set(typo_scores[:40]) == {1.0}
    )


def test_text_with_only_rare_terms_matches_only_exact_duplicates(spark, lexicon):
    original, edited = (
        [" ".join(f"w{n}" for n in range(start, start + 200))] for start in (0, 5)
    )
    assert compute_group_similarities(
        spark, lexicon, original, original, edited
    ).tolist() == [[1.0], [0.0]]


def test_signatures_and_similarity_match_brute_force(spark, lexicon):
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text))
    )
    texts = [
        *TEXTS[::3],
        *(
            generate_prose(word_count, 1, vocabulary=300)
            for word_count in range(1, 200, 7)
        ),
        "",
        "unheard of",
    ]
    expected = [
        brute_force.compute_imatch_signatures(text, doc_freqs, range(2, 21))
        for text in texts
    ]
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, enumerate(texts)), lexicon
    )
    previous_signatures = F.coalesce(
        F.lag("signatures").over(Window.orderBy("doc_id")), "signatures"
    )
    actual_df = fingerprints_df.withColumn("other", previous_signatures).select(
        "signatures", fingerprint_similarity(F.col("signatures"), F.col("other"))
    )
    pairs = zip(expected, expected[:1] + expected[:-1], strict=True)
    assert collect_rows(actual_df) == [
        (current, brute_force.compute_similarity(current, previous))
        for current, previous in pairs
    ]


def test_preserves_edge_case_rows_and_assigns_one_fingerprint_per_distinct_text(
    spark, lexicon
):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "original", F.coalesce("text", F.lit(""))
    )
    with override_settings(spark, LARGE_SCALE_SETTINGS):
        result = collect_records(
            fingerprint_documents(docs_df, lexicon).withColumn(
                "written", format_fingerprint(F.col("signatures"))
            )
        )
    assert count_records_by(result, "doc_id", "source") == Counter(
        (row[0], row[3]) for row in make_edge_case_rows()
    )
    assert (
        len(count_records_by(result, "original"))
        == len(count_records_by(result, "written"))
        == len(count_records_by(result, "original", "written"))
    )


@pytest.mark.parametrize("values", [{}, LARGE_SCALE_SETTINGS])
def test_edge_case_signatures_match_brute_force_for_both_join_strategies(
    spark, lexicon, values
):
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text))
    )
    # Use enough texts per task to trigger Spark's sort-based aggregation fallback, and duplicate each one.
    rows = (
        make_edge_case_rows()
        + [(n % 3 or None, f"{generate_prose(n % 40, n)} typoo{n}") for n in range(400)]
        * 2
    )
    with override_settings(spark, values):
        actual = collect_rows(
            fingerprint_documents(make_documents_df(spark, rows), lexicon).select(
                "doc_id", "signatures"
            )
        )
    expected = [
        (
            row[0],
            brute_force.compute_imatch_signatures(
                row[1] or "", doc_freqs, range(2, 21)
            ),
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_join_does_not_emit_rows_for_lexicon_terms(spark, lexicon):
    texts = [
        " ".join([*sorted(terms), "typoo"])
        for terms in get_terms_in_frequency_band(TEXTS)
    ]
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fingerprints_df = fingerprint_documents(
            make_documents_df(spark, enumerate(texts)), lexicon
        )
        assert sum(row.n_terms for row in fingerprints_df.collect()) == sum(
            map(len, get_terms_in_frequency_band(TEXTS))
        )
    plan_node = fingerprints_df._jdf.queryExecution().executedPlan()
    while "Join" not in plan_node.nodeName():
        plan_node = plan_node.children().head()
    # Expect two rows per text: one for the text itself and one for its out-of-vocabulary term.
    assert plan_node.metrics().apply("numOutputRows").value() == 2 * len(texts)


def test_empty_lexicon_falls_back_to_text_hashes(spark):
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, enumerate(TEXTS[:3])),
        build_lexicon(make_documents_df(spark, [])),
    )
    expected = [
        (0, brute_force.compute_imatch_signatures(text, Counter(), range(2, 21)))
        for text in TEXTS[:3]
    ]
    assert_same_rows(
        collect_rows(fingerprints_df.select("n_terms", "signatures")), expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_records(fingerprint_documents(empty_df, build_lexicon(empty_df))) == []
    )
