"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

All rules are evaluated in a single expression per document row, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.expressions import (
    WORD_PATTERN,
    phrase_pattern,
    array_sum,
    let,
    find_matches,
    repeated_window_starts,
    text_or_empty,
)
from bounceback.llm.frames import with_struct_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>~^]+|[!?][!?]+"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*+\s*+\z"""
# Separators between menu or breadcrumb entries.
_SEPARATORS = ("|", ">", ">>", "»", "›", "·", "•", "/", "::")
# Web page link and button labels, matched against whole lines.
_NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "share this",
    "contact us",
)
# Phrases found in legal footers, consent banners and placeholder text.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules."""

    # A line counts as navigation if at least this fraction of its words are separators.
    separator_share: float = 0.2
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    most_boilerplate_words: int = 30
    # A line fails the punctuation rule if it has more than this many symbol runs per word,
    noise_share: float = 0.4
    # or if it has at most this many words and no terminal punctuation.
    most_fragment_words: int = 8
    # A document is rejected if more than this fraction of its word characters are in failed lines.
    most_lost_share: float = 0.3
    fewest_words: int = 20
    repeat_window: int = 8
    most_repeated_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words in a repeated window) are computed on the original text. ``base_failed`` flags text
    that is too short or too repetitive. ``clean_text`` omits the failed lines, ``n_<rule>_lines`` counts them under
    the first rule they fail, and ``lost_share`` is their fraction of the word characters. ``kept`` is true if the
    document passes.

    Blank lines pass. A null or empty text is rejected, with all metrics 0 and an empty ``clean_text``.
    A value exactly at a document-level threshold passes. Rows are evaluated independently.
    """
    lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    return with_struct_fields(
        docs,
        let(lines, lambda evaluated_lines: _evaluate_document(evaluated_lines, rules)),
    )


def meets_retention_thresholds(
    original_text: Column, cleaned_text: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return whether text cleaned by a downstream step meets the word count and character loss thresholds."""

    def count_chars(words: Column) -> Column:
        return F.length(F.concat_ws("", words))

    def check_thresholds(words: Column) -> Column:
        lost_share = let(
            count_chars(find_matches(original_text, WORD_PATTERN)),
            lambda total_chars: (total_chars - count_chars(words))
            / F.greatest(total_chars, F.lit(1)),
        )
        return (F.size(words) >= rules.fewest_words) & (
            lost_share <= rules.most_lost_share
        )

    return let(find_matches(cleaned_text, WORD_PATTERN), check_thresholds)


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    def apply_line_rules(words: Column) -> Column:
        n_words = F.size(words)
        n_separators = F.size(F.filter(words, lambda word: word.isin(*_SEPARATORS)))
        is_short = n_words <= rules.most_fragment_words
        is_navigation = (
            n_separators >= F.greatest(n_words * rules.separator_share, F.lit(2))
        ) | (
            is_short & line.rlike(rf"\A\W*+{phrase_pattern(_NAVIGATION_PHRASES)}\W*+\z")
        )
        is_boilerplate = (n_words <= rules.most_boilerplate_words) & line.rlike(
            phrase_pattern(_BOILERPLATE_PHRASES)
        )
        fails_punctuation = (is_short & ~line.rlike(_SENTENCE_END_PATTERN)) | (
            F.size(find_matches(line, _NOISE_PATTERN)) > n_words * rules.noise_share
        )
        failed_rule = F.when(n_words == 0, F.lit(None))
        for rule, fails in zip(
            LINE_RULES, (is_navigation, is_boilerplate, fails_punctuation), strict=True
        ):
            failed_rule = failed_rule.when(fails, rule)
        n_chars = F.length(F.concat_ws("", words))
        return F.struct(
            line.alias("line"),
            words.alias("words"),
            n_chars.alias("chars"),
            failed_rule.alias("failed"),
        )

    return let(find_matches(line, WORD_PATTERN), apply_line_rules)


def _evaluate_document(lines: Column, rules: QualityRules) -> Column:
    nonblank_lines = F.filter(lines, lambda line: line["chars"] > 0)["line"]
    metric_exprs = {
        "n_words": array_sum(F.transform(lines, lambda line: F.size(line["words"]))),
        "word_chars": array_sum(lines["chars"]),
        "n_symbols": F.size(find_matches(text_or_empty(), _SYMBOL_PATTERN)),
        "n_dup_lines": F.size(nonblank_lines)
        - F.size(F.array_distinct(nonblank_lines)),
        "n_repeat_words": let(
            F.flatten(lines["words"]),
            lambda words: _count_repeated_words(words, rules.repeat_window),
        ),
    }
    removed_chars = array_sum(
        F.filter(lines, lambda line: line["failed"].isNotNull())["chars"]
    )

    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failed"] == rule)).cast(
            "bigint"
        )

    def build_result(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        too_repetitive = (
            100 * metrics["n_repeat_words"] > rules.most_repeated_percent * n_words
        )
        base_failed = (n_words < rules.fewest_words) | too_repetitive
        lost_share = removed_chars / F.greatest(metrics["word_chars"], F.lit(1))
        return F.struct(
            *(metrics[name].alias(name) for name in metric_exprs),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.most_lost_share)).alias("kept"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
            lost_share.alias("lost_share"),
            F.concat_ws(
                "\n", F.filter(lines, lambda line: line["failed"].isNull())["line"]
            ).alias("clean_text"),
        )

    return let(
        F.struct(
            *(value.cast("bigint").alias(name) for name, value in metric_exprs.items())
        ),
        build_result,
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a window that occurs more than once. Windows are compared by 64-bit hash."""

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    return let(repeated_window_starts(words, width), count_covered_words)
