"""Tests for periodic run detection and collapsing. All repetitive texts are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from bounceback.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from bounceback.llm.suffix_automaton import SuffixAutomaton, find_periodic_runs
from tests.llm.brute_force import collapse_runs, periodic_runs, split_words
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
)


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "é", "a."], k=rng.randint(1, 3))
    pattern = generate_nested_repeats(rng, depth - 1)
    return (
        pattern * rng.randint(1, 6)
        + pattern[: rng.randint(0, 3)]
        + generate_nested_repeats(rng, rng.randrange(depth))
    )


def fibonacci_word(length: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def collect_periodic_runs(spark, rows, **options) -> Counter:
    result = collect_records(
        collapse_periodic_runs(
            make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "RUNS")), **options
        )
    )
    return Counter(
        (
            row["doc_id"],
            row["collapsed_text"],
            *(tuple(run.values()) for run in row["runs"]),
        )
        for row in result
    )


def test_automaton_finds_all_tandem_repeats_in_binary_texts():
    for words in [*product("ab", repeat=11), fibonacci_word(2000)]:
        assert find_periodic_runs(words, 2, 2) == periodic_runs(list(words), 2, 2)


def test_average_segment_count_per_append_is_bounded():
    for words in (
        fibonacci_word(20_000),
        ["a"] * 20_000,
        [*"a" * 10_000, "b", *"a" * 10_000],
    ):
        automaton = SuffixAutomaton()
        assert sum(len(automaton.append(word)) for word in words) < 20 * len(words)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shortest": 2, "fewest_periods": 2}, {"shortest": 11, "fewest_periods": 3}],
)
def test_runs_and_collapsed_texts_match_brute_force(spark, sizes):
    rng = random.Random(13)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(generate_nested_repeats(rng, n % 5))
        for n in range(400)
    ]
    rows = [row for row in make_edge_case_rows() if not sizes or row[0] != -6] + list(
        enumerate(texts, start=10)
    )
    runs_per_doc = [periodic_runs(split_words(row[1]), **sizes) for row in rows]
    assert sum(map(len, runs_per_doc)) > 1000
    expected = (
        (row[0], collapse_runs(split_words(row[1]), doc_runs), *doc_runs)
        for row, doc_runs in zip(rows, runs_per_doc, strict=True)
    )
    assert collect_periodic_runs(spark, rows, **sizes) == Counter(expected)


def test_detects_long_runs_and_many_short_runs_without_truncation(spark):
    passage = generate_prose(5000, 1, vocabulary=10**9)
    distinct_words = [f"w{n}" for n in range(20_000)]
    texts = [
        "x " * 200_000,
        f"start {f'{passage} ' * 4}end",
        " ".join(word for word in distinct_words for _ in range(6)),
    ]
    assert set(collect_periodic_runs(spark, enumerate(texts))) == {
        (0, "x", (0, 200_000, 1)),
        (1, f"start {passage} end", (1, 20_000, 5000)),
        (2, " ".join(distinct_words), *((6 * n, 6, 1) for n in range(20_000))),
    }


def test_most_repeated_run_returns_first_run_with_highest_exponent(spark):
    texts = [
        "a b " * 6 + "c " * 6 + "d e f " * 5,
        "a b " * 6 + "c d " * 6 + "c",
        "no run",
    ]
    actual_df = collapse_periodic_runs(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", most_repeated_run(F.col("runs")))
    assert dict(actual_df.collect()) == {0: (0, 12, 2), 1: (12, 13, 2), 2: None}


def test_handles_empty_input_and_rejects_fewer_than_two_periods(spark):
    assert not collect_periodic_runs(spark, [])
    with pytest.raises(ValueError, match="two periods"):
        collect_periodic_runs(spark, [], fewest_periods=1)
