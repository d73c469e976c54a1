"""Detect and mask personal data (PII) using weak supervision.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A first pass
over the corpus counts the combinations of votes and features. From those counts, expectation-maximisation estimates
each labeler's reliability. The weighted votes then label the training examples for a logistic span classifier. It
uses only hashed lexical features of a span and its context, never the votes, so it learns to detect spans that every
labeler misses. A second pass applies the votes and classifier as column expressions. Neither pass shuffles the text.
"""

import json
import operator
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.expressions import let, find_matches, prefix_scan, text_or_empty
from bounceback.llm.frames import with_struct_fields
from bounceback.llm.label_model import (
    DOUBT,
    estimate_reliabilities,
    log_odds,
    train_classifier,
    weighted_vote,
)
from bounceback.llm.span_labelers import KINDS, LABELERS, PiiType, matches_condition
from bounceback.operators.frames import text_array
from bounceback.sources.storage import scratch_scope, staged

_CONTEXT_CHARS = 48
# Classifier features for a span. Each is hashed, together with the PII type, into one of _HASH_BUCKETS buckets.
FEATURES = ("word_before", "two_words_before", "word_after", "last_word", "shape")
_HASH_BUCKETS = 1 << 13


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities per PII type, and classifier weights per feature and hash bucket."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII.

        The classifier's negative examples come mostly from abstentions, which should not override a vote. Its margin
        is therefore added to the vote margin only when it is positive and no labeler votes against the candidate.
        """

        def sum_terms(terms: Column) -> Column:
            return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

        labeler_weights = _matrix_literal(
            log_odds(
                np.array(
                    [
                        list(self.reliabilities[pii_type.name].values())
                        for pii_type in KINDS
                    ]
                )
            )
        )
        vote_margin = sum_terms(
            F.zip_with(
                candidate["votes"],
                labeler_weights[candidate["kind"]],
                lambda vote, weight: vote * weight,
            )
        )
        classifier_margin = sum_terms(
            F.transform(
                candidate["wording"],
                lambda bucket, i: _matrix_literal(self.weights)[i][bucket],
            )
        )
        classifier_boost = F.greatest(
            F.when(F.array_min(candidate["votes"]) >= 0, classifier_margin), F.lit(0.0)
        )
        return 1 / (1 + F.exp(-(DOUBT + vote_margin + classifier_boost)))


def fit_span_model(docs: DataFrame, max_examples: int = 10_000) -> SpanModel:
    """Estimate labeler reliabilities from all candidate spans and train the classifier.

    Training examples are deduplicated by their features, so copies add no weight. Each combination of PII type and
    vote pattern is hash-sampled to at most roughly ``max_examples`` examples, which are reweighted to compensate.
    With no candidates, the model falls back to a majority vote.
    """
    with scratch_scope(docs.sparkSession):
        candidates = docs.select(F.inline(_find_candidate_spans(text_or_empty())))
        patterns = staged(
            candidates.groupBy("kind", "votes", "wording").count(), "span-patterns"
        )
        downsample_factor = F.ceil(F.count("*") / max_examples).alias("thinning")
        # Three votes yield at most 27 rows per PII type, regardless of corpus size.
        vote_counts = patterns.groupBy("kind", "votes").agg(
            F.sum("count").alias("spans"), downsample_factor
        )
        with_features = patterns.dropna().join(
            F.broadcast(vote_counts), ["kind", "votes"]
        )
        examples = sorted(
            with_features.where(
                F.pmod(F.xxhash64("wording"), "thinning") == 0
            ).collect()
        )
        vote_count_rows = sorted(vote_counts.collect())
    estimates = []
    for type_index in range(len(KINDS)):
        vote_matrix = np.reshape(
            [
                [*row.votes, row.spans]
                for row in vote_count_rows
                if row.kind == type_index
            ],
            (-1, len(LABELERS) + 1),
        )
        estimates.append(
            estimate_reliabilities(vote_matrix[:, :-1], vote_matrix[:, -1])
        )
    features = np.array([row.wording for row in examples], int).reshape(
        -1, len(FEATURES)
    )
    margins = np.array(
        [weighted_vote(np.array(row.votes), estimates[row.kind]) for row in examples]
    )
    weights = train_classifier(
        features, margins, np.array([row.thinning for row in examples]), _HASH_BUCKETS
    )
    by_labeler = (
        dict(zip(LABELERS, estimate.tolist(), strict=True)) for estimate in estimates
    )
    return SpanModel(
        {
            pii_type.name: reliabilities
            for pii_type, reliabilities in zip(KINDS, by_labeler, strict=True)
        },
        weights,
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans`` and ``masked_text``, fitting a model on ``docs`` if none is given.

    A span has ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive), ``certain`` and
    ``probability``. Spans are sorted by start, then in ``KINDS`` order. Spans marked ``certain`` (well-formed email
    and IP addresses, card numbers that pass the Luhn check, international phone numbers) are always reported. Other
    candidates are reported if their probability is at least ``threshold`` and no earlier span contains them.

    ``masked_text`` replaces each span with a placeholder such as ``[EMAIL]``; overlapping spans share one. A null or
    empty text has no spans and is returned unchanged.
    """
    model = model or fit_span_model(docs)
    scored = F.transform(
        _find_candidate_spans(text_or_empty()),
        lambda span: span.withField("probability", model.probability(span)),
    )
    accepted = F.sort_array(
        F.filter(
            scored, lambda span: span["certain"] | (span["probability"] >= threshold)
        )
    )

    def build_result(spans: Column) -> Column:
        # Element i is the maximum end offset, in bytes, of the spans before span i.
        running_max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(spans["byte_end"], F.greatest)
        )
        return let(
            running_max_ends,
            lambda max_ends: F.struct(
                _format_spans(spans, max_ends), _mask_spans(spans, max_ends)
            ),
        )

    return with_struct_fields(docs, let(accepted, build_result))


def _matrix_literal(values: np.ndarray) -> Column:
    return F.from_json(
        F.lit(json.dumps(values.round(4).tolist())), "array<array<double>>"
    )


def _find_candidate_spans(text: Column) -> Column:
    def find_spans(marked: bool) -> Column:
        return F.concat(
            *(
                _find_spans_of_kind(text, type_index, pii_type)
                for type_index, pii_type in enumerate(KINDS)
                if pii_type.marked == marked
            )
        )

    candidates = F.concat(
        F.when(text.rlike("[0-9@]"), find_spans(True)).otherwise(F.array()),
        find_spans(False),
    )
    return F.transform(
        candidates,
        lambda span: span.withField(
            "wording", F.when(~span["certain"], _hash_span_features(span))
        ),
    )


def _find_spans_of_kind(text: Column, type_index: int, pii_type: PiiType) -> Column:
    """Return the candidates for one PII type. Offsets are cumulative lengths of the matches and the gaps between."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                operator.add,
            )

        def build_candidate(value: Column, i: Column, ends: Column) -> Column:
            left_context = F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)
            return F.struct(
                (ends["chars"][i] - F.length(value)).alias("start"),
                F.lit(type_index).alias("kind"),
                ends["chars"][i].alias("end"),
                (ends["bytes"][i] - F.octet_length(value)).alias("byte_start"),
                ends["bytes"][i].alias("byte_end"),
                matches_condition(value, pii_type.certain).alias("certain"),
                F.array(
                    pii_type.regex.vote(value),
                    pii_type.gazetteer.vote(value),
                    pii_type.context.vote(left_context),
                ).alias("votes"),
                F.array(
                    left_context, value, F.substring(gaps[i + 1], 1, _CONTEXT_CHARS)
                ).alias("wording"),
            )

        end_offsets = F.struct(
            compute_end_offsets(F.length).alias("chars"),
            compute_end_offsets(F.octet_length).alias("bytes"),
        )
        return let(
            end_offsets,
            lambda ends: F.transform(
                matches, lambda value, i: build_candidate(value, i, ends)
            ),
        )

    def locate_if_matched(matches: Column) -> Column:
        candidates = let(
            F.split(text, pii_type.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return let(find_matches(text, pii_type.pattern), locate_if_matched)


def _hash_span_features(span: Column) -> Column:
    """Hash a span's ``FEATURES``. The first word is not a feature, or the classifier would only learn the gazetteers."""
    left_context, value, right_context = (
        F.lower(F.trim(F.translate(span["wording"][i], "\n", " "))) for i in range(3)
    )
    word_specs = (left_context, -1), (left_context, -2), (right_context, 1), (value, -1)
    words = (F.substring_index(text, " ", count) for text, count in word_specs)
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}++", "a"), "[0-9]", "9")
    return F.array(
        *(
            F.pmod(F.hash(span["kind"], feature), F.lit(_HASH_BUCKETS))
            for feature in (*words, shape)
        )
    )


def _format_spans(spans: Column, max_ends: Column) -> Column:
    def format_span(span: Column) -> Column:
        type_name = text_array(pii_type.name for pii_type in KINDS)[span["kind"]]
        fields = (
            span[field].alias(field)
            for field in ("start", "end", "certain", "probability")
        )
        return F.struct(type_name.alias("kind"), *fields)

    outermost = F.filter(
        spans, lambda span, i: span["certain"] | (span["byte_end"] > max_ends[i])
    )
    return F.transform(outermost, format_span).alias("spans")


def _mask_spans(spans: Column, max_ends: Column) -> Column:
    """Replace spans with placeholders. Slice by byte offset, since indexing by code point scans from the start."""
    placeholders = text_array(f"[{pii_type.name.upper()}]" for pii_type in KINDS)

    def build_masked_text(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def build_segment(span: Column, i: Column) -> Column:
            start = span["byte_start"]
            return F.when(
                start >= max_ends[i],
                F.concat(slice_text(max_ends[i], start), placeholders[span["kind"]]),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text_bytes))
        return F.concat(F.concat_ws("", F.transform(spans, build_segment)), suffix)

    return let(F.col("text").cast("binary"), build_masked_text).alias("masked_text")
