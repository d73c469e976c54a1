"""Licence detection using the Dice coefficient between the word bigrams of a passage and those of a template.

A licence may be a whole file, a header or one sentence, so every run of consecutive sentences is a candidate passage.
A line break also ends a sentence. Sets of sizes a <= b can reach a coefficient t only if a >= b * t / (2 - t). This
length filter is applied twice, with no false negatives: a template is skipped for a document that contains too few of
its bigrams, and for a passage that is too small or too large. Each text is scanned in a single pass and runs are
dropped once they grow too large, so the time is linear in its length. The scan is one expression and needs no shuffle.

Related licences differ by a word or two, which barely affects the coefficient, so a passage must also contain the
bigrams of the template's name and version.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.llm.expressions import let, find_matches, text_or_empty
from bounceback.llm.frames import with_struct_fields
from bounceback.llm.licence_templates import TEMPLATES, Template

# A version number such as 2.0 is one word.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"
# Copyright holder statements vary between copies and are not part of the licence.
_COPYRIGHT_PATTERN = (
    r"copyright (?:\(c\)|©|[0-9]{4})[^\n]{0,80}?(?=all rights reserved|\.\s|\n|\z)"
)
_SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}
# "v2", "v. 2.0" and "version 2.0" all become "version 2".
_VERSION_REPLACEMENTS = {
    r"\.(?<=[0-9]\.)0(?!\.?[0-9])": "",
    r"v(?<!\wv)\W*+(?=[0-9])": "version ",
}
_SENTENCE_BREAK_PATTERN = r"[.!?]\s++|\n"
_TEMPLATE_TYPE = """array<struct<
    licence: string, bigrams: array<bigint>, required: array<bigint>, verbatim: boolean, unless: array<bigint>>>"""
_MATCHES_TYPE = """array<struct<
    minus_dice: double, minus_size: int, licence: string, shared: array<bigint>, unless: array<bigint>>>"""


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add ``licences``, listing each licence that is the best match for some passage, with its highest ``dice``.

    Entries are ordered by weight, which is a match's shared bigram count times its coefficient, so a full licence text
    ranks above an isolated notice. Ties are broken by higher coefficient, then longer template, then name.
    The ``licence`` and ``dice`` columns hold the first entry. They are null if nothing matches, as for null or empty
    text, or if the text contains one of that template's ``unless`` phrases.

    Case, punctuation, comment markers, line wrapping and copyright holders are ignored. A match is dropped if a better
    one covers all of its shared bigrams, so part of a licence is not mistaken for a related one.
    """
    if not 0 < threshold <= 1 or not templates:
        raise ValueError("a scan needs templates and a threshold above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates)
    catalogue = F.from_json(F.lit(json.dumps(compiled)), _TEMPLATE_TYPE)
    vocabulary = sorted(
        {
            bigram
            for template in compiled
            for bigram in template["bigrams"] + template["unless"]
        }
    )

    def can_reach_threshold(smaller: Column, larger: Column) -> Column:
        return 2 * smaller / (smaller + larger) >= threshold

    def filter_templates(doc_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            overlap = F.size(F.array_intersect(doc_bigrams, template["bigrams"]))
            return _contains_required_bigrams(
                doc_bigrams, template
            ) & can_reach_threshold(overlap, F.size(template["bigrams"]))

        return F.filter(catalogue, is_candidate)

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        def is_eligible(template: Column) -> Column:
            size = F.size(bigrams)
            template_size = F.size(template["bigrams"])
            in_bounds = can_reach_threshold(
                F.least(size, template_size), F.greatest(size, template_size)
            )
            return (
                in_bounds
                & (~template["verbatim"] | (size == template_size))
                & _contains_required_bigrams(bigrams, template)
            )

        return F.array_min(
            F.transform(
                F.filter(candidates, is_eligible),
                lambda template: _score_match(bigrams, template),
            )
        )

    def scan_sentences(
        sentences: Column, candidates: Column, max_size: Column
    ) -> Column:
        def update_state(state: Column, sentence: Column) -> Column:
            def score_runs(runs: Column) -> Column:
                best = F.transform(runs, lambda run: find_best_match(run, candidates))
                matches = _merge_matches(
                    state["found"],
                    F.filter(best, lambda match: -match["minus_dice"] >= threshold),
                )
                return _scan_state(
                    runs, F.when(sentence["is_edge"], matches).otherwise(state["found"])
                )

            extended = _extend_runs(state["runs"], sentence)
            return let(
                F.filter(
                    extended, lambda run: can_reach_threshold(max_size, F.size(run))
                ),
                score_runs,
            )

        initial_state = _scan_state(
            F.array().cast("array<array<bigint>>"), F.array().cast(_MATCHES_TYPE)
        )
        return F.aggregate(sentences, initial_state, update_state)["found"]

    def detect_licences(text: Column) -> Column:
        def match_templates(doc_bigrams: Column, candidates: Column) -> Column:
            sizes = F.transform(
                candidates, lambda template: F.size(template["bigrams"])
            )
            matches = let(
                F.array_max(sizes),
                lambda max_size: scan_sentences(
                    _sentence_bigrams(text, doc_bigrams), candidates, max_size
                ),
            )
            return let(
                F.when(F.size(candidates) > 0, matches).otherwise(F.array()),
                lambda ranked: _summarize_matches(ranked, doc_bigrams),
            )

        known_bigrams = F.filter(_bigrams(text), lambda bigram: bigram.isin(vocabulary))
        return let(
            known_bigrams,
            lambda bigrams: let(
                filter_templates(bigrams),
                lambda candidates: match_templates(bigrams, candidates),
            ),
        )

    return with_struct_fields(
        docs, let(_normalize_licence_text(text_or_empty()), detect_licences)
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions that are applied to documents."""
    phrases = sorted(
        {
            phrase
            for template in templates
            for phrase in (template.text, *template.required, *template.unless)
        }
    )
    texts = F.from_json(F.lit(json.dumps(phrases)), "array<string>")
    [sets] = (
        spark.range(1)
        .select(
            F.transform(texts, lambda text: _bigrams(_normalize_licence_text(text)))
        )
        .first()
    )
    if not all(sets):
        raise ValueError("a template and each of its phrases need at least two words")
    bigrams_by_phrase = dict(zip(phrases, sets, strict=True))

    def get_bigrams(template_phrases: Sequence[str]) -> list[int]:
        return [
            bigram
            for phrase in template_phrases
            for bigram in bigrams_by_phrase[phrase]
        ]

    return [
        {
            "licence": template.licence,
            "bigrams": bigrams_by_phrase[template.text],
            "required": get_bigrams(
                [template.text] if template.verbatim else template.required
            ),
            "verbatim": template.verbatim,
            "unless": get_bigrams(template.unless),
        }
        for template in templates
    ]


def _contains_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(
        template["required"], lambda bigram: F.array_contains(bigrams, bigram)
    )


def _normalize_licence_text(text: Column) -> Column:
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_PATTERN, "")
    for variant, replacement in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    for variant, replacement in _VERSION_REPLACEMENTS.items():
        text = F.regexp_replace(text, variant, replacement)
    return text


def _bigrams(text: Column) -> Column:
    return let(find_matches(text, _WORD_PATTERN), _hash_word_pairs)


def _hash_word_pairs(words: Column) -> Column:
    return F.array_distinct(
        F.transform(
            F.slice(words, 2, F.size(words)), lambda word, i: F.xxhash64(words[i], word)
        )
    )


def _sentence_bigrams(text: Column, doc_bigrams: Column) -> Column:
    """Return each sentence's bigrams (``own``), the bigram joining it to the previous one (``link``) and ``is_edge``.

    ``is_edge`` marks sentences that overlap ``doc_bigrams``, the template bigrams present in the document. Only these
    need to start or end a run, since any other sentence would just lower the run's coefficients.
    """

    def annotate_sentences(sentences: Column) -> Column:
        def boundary_bigram(i: Column) -> Column:
            bigram = F.xxhash64(F.element_at(sentences[i - 1], -1), sentences[i][0])
            return F.when((i > 0) & (i < F.size(sentences)), F.array(bigram)).otherwise(
                F.array()
            )

        def to_struct(bigrams: Column, i: Column) -> Column:
            is_edge = F.arrays_overlap(
                doc_bigrams,
                F.concat(boundary_bigram(i), bigrams, boundary_bigram(i + 1)),
            )
            return F.struct(
                bigrams.alias("own"),
                boundary_bigram(i).alias("link"),
                is_edge.alias("is_edge"),
            )

        return F.transform(F.transform(sentences, _hash_word_pairs), to_struct)

    words = F.transform(
        F.split(text, _SENTENCE_BREAK_PATTERN),
        lambda sentence: find_matches(sentence, _WORD_PATTERN),
    )
    return let(
        F.filter(words, lambda sentence_words: F.size(sentence_words) > 0),
        annotate_sentences,
    )


def _scan_state(runs: Column, matches: Column) -> Column:
    return F.struct(runs.alias("runs"), matches.alias("found"))


def _extend_runs(runs: Column, sentence: Column) -> Column:
    """Return the distinct bigram sets of runs ending at ``sentence``. They are nested, so equal sizes mean equal sets."""

    def deduplicate(sets: Column) -> Column:
        return F.filter(
            sets, lambda run, i: ~F.size(run).eqNullSafe(F.size(F.get(sets, i + 1)))
        )

    extended = F.transform(
        runs,
        lambda run: F.array_union(run, F.concat(sentence["link"], sentence["own"])),
    )
    return let(
        F.concat(
            extended,
            F.when(sentence["is_edge"], F.array(sentence["own"])).otherwise(F.array()),
        ),
        deduplicate,
    )


def _score_match(bigrams: Column, template: Column) -> Column:
    """Score a passage against a template, returning a struct that sorts better matches first."""

    def build_match(shared: Column) -> Column:
        size = F.size(template["bigrams"])
        dice = 2 * F.size(shared) / (F.size(bigrams) + size)
        sort_keys = (
            (-dice).alias("minus_dice"),
            (-size).alias("minus_size"),
            template["licence"].alias("licence"),
        )
        return F.struct(
            *sort_keys, shared.alias("shared"), template["unless"].alias("unless")
        )

    return let(F.array_intersect(bigrams, template["bigrams"]), build_match)


def _merge_matches(matches: Column, new_matches: Column) -> Column:
    """Merge two match arrays, best first, dropping any match whose shared bigrams are a subset of a better match's."""

    def drop_subsumed(ranked: Column) -> Column:
        def is_subsumed(match: Column, better_matches: Column) -> Column:
            return F.exists(
                better_matches,
                lambda other: F.size(F.array_except(match["shared"], other["shared"]))
                == 0,
            )

        return F.filter(
            ranked, lambda match, i: ~is_subsumed(match, F.slice(ranked, 1, i))
        )

    return let(F.sort_array(F.concat(matches, new_matches)), drop_subsumed)


def _summarize_matches(ranked: Column, doc_bigrams: Column) -> Column:
    def add_weight(match: Column) -> Column:
        same_licence = F.filter(
            ranked, lambda other: other["licence"] == match["licence"]
        )
        minus_weight = F.array_min(
            F.transform(
                same_licence,
                lambda other: other["minus_dice"] * F.size(other["shared"]),
            )
        )
        return F.struct(minus_weight.alias("minus_weight"), match.alias("match"))

    def output_fields(match: Column) -> list[Column]:
        return [match["licence"].alias("licence"), (-match["minus_dice"]).alias("dice")]

    def build_summary(ordered: Column) -> Column:
        best = F.get(ordered, 0)
        licences = F.transform(ordered, lambda match: F.struct(*output_fields(match)))
        return F.struct(
            *output_fields(
                F.when(~F.arrays_overlap(doc_bigrams, best["unless"]), best)
            ),
            licences.alias("licences")
        )

    best_per_licence = F.filter(
        ranked,
        lambda match, i: F.array_position(ranked["licence"], match["licence"]) == i + 1,
    )
    return let(
        F.sort_array(F.transform(best_per_licence, add_weight))["match"], build_summary
    )
