"""Detect and collapse periodic runs, the repetition loops found in generated and scraped text.

A run is a maximal span of words that repeats with some minimal period. Every short window in a run also occurs one
period earlier or later, so Spark first prefilters each text to its spans of repeated windows. This preserves every
run and leaves nothing to search in most prose. A suffix automaton then finds runs of any period in each span, and
Spark removes the repeats. No shuffle is needed.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.expressions import (
    WORD_PATTERN,
    let,
    find_matches,
    repeated_window_starts,
    prefix_scan,
    text_or_empty,
)
from bounceback.llm.frames import IsolatedFrame, with_struct_fields
from bounceback.llm.suffix_automaton import find_periodic_runs

_RUN_FIELDS = ("start", "length", "period")


def collapse_periodic_runs(
    docs: DataFrame, shortest: int = 6, fewest_periods: int = 4
) -> DataFrame:
    """Add ``runs`` (at least ``shortest`` words and ``fewest_periods`` periods each) and ``collapsed_text``.

    A run has ``start`` (0-based), ``length`` and ``period``, all in words. Words are split on ASCII whitespace and
    compared exactly. Runs may overlap or nest, and are sorted by start, then period. ``collapsed_text`` drops every
    word that falls in a run after its first period, and joins the remaining words with single spaces.

    A null text or one without words has no runs and collapses to an empty string. Rows are processed independently.
    """
    if shortest < 2 or fewest_periods < 2:
        raise ValueError("a run has at least two words and two periods")

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: bigint' for name in _RUN_FIELDS)}>>"
    )
    def find_runs_udf(spans_per_doc: pa.Array) -> pa.Array:
        starts, span_words = spans_per_doc.flatten().flatten()
        word_ids = span_words.flatten().dictionary_encode().indices.to_numpy()
        bounds = pairwise(span_words.offsets.to_numpy() - span_words.offsets[0].as_py())
        runs_per_doc = [[] for _ in range(len(spans_per_doc))]
        for row_index, span_start, (low, high) in zip(
            spans_per_doc.value_parent_indices().tolist(),
            starts.tolist(),
            bounds,
            strict=True,
        ):
            runs = find_periodic_runs(
                word_ids[low:high].tolist(), shortest, fewest_periods
            )
            runs_per_doc[row_index] += [
                (span_start + start, length, period) for start, length, period in runs
            ]
        return pa.array(
            runs_per_doc, pa.list_(pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int64())))
        )

    def prefilter(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            _find_repetitive_spans(words, shortest, fewest_periods).alias("stretches"),
        )

    isolated = IsolatedFrame(docs, "text")
    with_runs = with_struct_fields(
        isolated.rows, let(find_matches(text_or_empty(), WORD_PATTERN), prefilter)
    ).withColumn("runs", find_runs_udf("stretches"))
    collapsed_words = let(
        F.col("words"), lambda words: _remove_repeats(words, F.col("runs"))
    )
    return isolated.result(
        with_runs.withColumn("collapsed_text", F.concat_ws(" ", collapsed_words)),
        "runs",
        "collapsed_text",
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def _find_repetitive_spans(words: Column, shortest: int, fewest_periods: int) -> Column:
    """Return the ``start`` and ``words`` of each maximal span whose windows all occur more than once in the text."""
    # With this width, every window recurs earlier or later within even the shortest run of any period.
    width = min(
        max(shortest, fewest_periods * period) - 2 * period + 1
        for period in range(1, shortest)
    )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(
            first.alias("start"),
            F.slice(words, first + 1, last - first + width).alias("words"),
        )

    def merge_consecutive_windows(starts: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            return F.filter(
                starts,
                lambda start, i: ~F.get(starts, i + direction).eqNullSafe(
                    start + direction
                ),
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    return F.filter(
        let(repeated_window_starts(words, width), merge_consecutive_windows),
        lambda span: F.size(span["words"]) >= shortest,
    )


def _remove_repeats(words: Column, runs: Column) -> Column:
    def build_span(start: Column, end: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    def remove_spans(spans: Column) -> Column:
        def slice_gaps(max_ends: Column) -> Column:
            return F.transform(
                spans,
                lambda span, i: F.slice(
                    words, max_ends[i] + 1, _excess(span["start"], max_ends[i])
                ),
            )

        # Element i is the maximum end offset, in words, of the spans before span i.
        return F.flatten(
            let(F.array_prepend(prefix_scan(spans["end"], F.greatest), 0), slice_gaps)
        )

    repeats = F.transform(
        runs,
        lambda run: build_span(
            run["start"] + run["period"], run["start"] + run["length"]
        ),
    )
    with_sentinel = F.array_append(
        F.sort_array(repeats), build_span(F.size(words), F.size(words))
    )
    return F.when(F.size(runs) == 0, words).otherwise(let(with_sentinel, remove_spans))


def _excess(value: Column, threshold: Column) -> Column:
    return F.greatest(value - threshold, F.lit(0))
