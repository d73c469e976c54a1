"""Recode text using a table of ranked rules, without a cross join of values and rules.

A rule has a ``rule_set``, a ``rule_rank``, a ``match_kind`` (exact, prefix, suffix or contains), a
``match_text`` without wildcards, and an ``outcome``. Matching ignores case and trailing spaces. Null
values and rules of any other kind never match.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bounceback.functions.text import (
    normalize_text,
    quote_identifier,
    sql_string_literal,
)

INLINE_SETTING = "spark.bounceback.inlineRules"
_DEFAULT_INLINE_RULES = 2000
_NORMALIZED_TEXT_COLUMN = "_folded"
_MATCH_TYPES = ("exact", "prefix", "suffix", "contains")

# SQL for the substring compared with a rule of n characters, for match types with one key per value.
_MATCH_KEY_TEMPLATES = {
    "exact": "{text}",
    "prefix": "left({text}, {n})",
    "suffix": "right({text}, {n})",
}
_SUBSTRINGS_TEMPLATE = "transform(sequence(1, greatest(length({text}) - {n} + 1, 1)), i -> substr({text}, i, {n}))"


class RuleSet:
    """A site's recoding rules, applied as a CASE expression up to the inline limit and with joins above it."""

    def __init__(self, rules: DataFrame):
        self._rules = rules.withColumn("match_text", normalize_text("match_text"))
        limit = int(
            rules.sparkSession.conf.get(INLINE_SETTING, str(_DEFAULT_INLINE_RULES))
        )
        rule_rows = self._rules.take(limit + 1)
        self._inline = (
            sorted(rule_rows, key=lambda rule: rule.rule_rank)
            if len(rule_rows) <= limit
            else None
        )

    def rule_set(self, name: str) -> DataFrame:
        """Return the rules in the named set, with normalized match text."""
        return self._rules.where(F.col("rule_set") == name).drop("rule_set")

    def first_match(
        self, df: DataFrame, column: str, rule_set: str, output_column: str
    ) -> DataFrame:
        """Add the outcome of the rule with the lowest ``rule_rank`` that matches ``column``, or null if none does."""
        df = df.withColumn(_NORMALIZED_TEXT_COLUMN, normalize_text(column))
        if self._inline is not None:
            rules = [
                rule
                for rule in self._inline
                if rule.rule_set == rule_set and rule.match_kind in _MATCH_TYPES
            ]
            return df.withColumn(output_column, _first_match_expr(rules)).drop(
                _NORMALIZED_TEXT_COLUMN
            )
        matches = join_matching_rules(
            df.select(_NORMALIZED_TEXT_COLUMN).distinct(),
            _NORMALIZED_TEXT_COLUMN,
            self.rule_set(rule_set),
        )
        outcomes = matches.groupBy(_NORMALIZED_TEXT_COLUMN).agg(
            F.min_by("outcome", "rule_rank").alias(output_column)
        )
        return df.join(
            outcomes.hint("rebalance"), _NORMALIZED_TEXT_COLUMN, "left"
        ).drop(_NORMALIZED_TEXT_COLUMN)

    def recode(
        self, df: DataFrame, column: str, rule_set: str, default: Column
    ) -> DataFrame:
        """Replace ``column`` with the outcome of its first matching rule, falling back to ``default``."""
        matched = self.first_match(df, column, rule_set, "_outcome")
        return matched.withColumn(column, F.coalesce("_outcome", default)).drop(
            "_outcome"
        )


def join_matching_rules(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Join each row to the rank and outcome of every rule it matches, without normalizing the text.

    Each value is exploded into join keys, only for the match types and lengths that occur in the
    rules, so matching is an equi-join.
    """
    rules = rules.where(F.col("match_kind").isin(*_MATCH_TYPES))
    key_specs = (
        rules.selectExpr(
            "match_kind", "IF(match_kind = 'exact', 0, length(match_text))"
        )
        .distinct()
        .collect()
    )
    join_key_exprs = [
        "CAST(array() AS array<struct<match_kind: string, match_text: string>>)"
    ]
    for kind, length in sorted(key_specs):
        substrings = (
            _SUBSTRINGS_TEMPLATE
            if kind == "contains"
            else f"array({_MATCH_KEY_TEMPLATES[kind]})"
        )
        substrings = substrings.format(text=quote_identifier(column), n=length)
        join_key_exprs.append(
            f"transform({substrings}, part -> named_struct('match_kind', '{kind}', 'match_text', part))"
        )
    exploded = df.selectExpr(
        "*", f"inline(array_distinct(concat({', '.join(join_key_exprs)})))"
    )
    return exploded.join(rules, ["match_kind", "match_text"]).select(
        *df.columns, "rule_rank", "outcome"
    )


def _first_match_expr(rules: Sequence[Row]) -> Column:
    """Build a CASE expression with one WHEN per group of consecutive rules that share an outcome."""
    branches = [
        f"WHEN {_matches_any(group)} THEN {sql_string_literal(outcome)}"
        for outcome, group in groupby(rules, key=lambda rule: rule.outcome)
    ]
    return F.expr(f"CASE {' '.join(branches)} END" if branches else "string(NULL)")


def _matches_any(rules: Iterable[Row]) -> str:
    """Build a SQL predicate matching any of the rules. Rules with the same match key share one IN list."""
    predicates = []
    literals_by_key = defaultdict(list)
    for rule in rules:
        if rule.match_kind == "contains":
            predicates.append(
                f"contains({_NORMALIZED_TEXT_COLUMN}, {sql_string_literal(rule.match_text)})"
            )
        else:
            key_expr = _MATCH_KEY_TEMPLATES[rule.match_kind].format(
                text=_NORMALIZED_TEXT_COLUMN, n=len(rule.match_text)
            )
            literals_by_key[key_expr].append(sql_string_literal(rule.match_text))
    return " OR ".join(
        [
            f"{key_expr} IN ({', '.join(literals)})"
            for key_expr, literals in literals_by_key.items()
        ]
        + predicates
    )
