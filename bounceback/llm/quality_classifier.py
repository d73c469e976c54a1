"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on statistics of the labelled texts. Every root-to-node path becomes a rule, and
L1-regularised logistic regression selects a small subset. The rules compile into one column expression, so
scoring a corpus takes a single pass, with no shuffle and no model on the executors.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.expressions import WORD_PATTERN, let, find_matches, text_or_empty
from bounceback.llm.frames import quoted_col, with_struct_fields
from bounceback.operators.skew import broadcast_if_small
from bounceback.sources.storage import create_scratch_folder, scratch_scope, staged

# Character patterns whose match counts are normalised by word count.
_COUNT_PATTERNS = {
    "symbols_per_word": r"[#*$%&|<>~^=_@]",
    "capitals_per_word": r"\p{Lu}",
    "digits_per_word": r"[0-9]",
    "stops_per_word": r"[.?。]",
    "commas_per_word": r"[,;:]",
    "exclamations_per_word": r"!",
}
STATISTICS = (
    "words",
    "word_length",
    "distinct_word_share",
    "words_per_line",
    "distinct_line_share",
    *_COUNT_PATTERNS,
)
_FIT_ROWS_PER_TASK = 25_000


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > cut`` if ``above``, otherwise ``statistic <= cut``."""

    statistic: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model where the log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weighted_rules: tuple[tuple[float, Rule], ...] = ()

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in self.weighted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1 for a non-null text."""

        def compute_log_odds(statistics: Column) -> Column:
            terms = (
                _matches_rule(rule, statistics).cast("double") * weight
                for weight, rule in self.weighted_rules
            )
            return F.aggregate(
                F.array(F.lit(self.intercept), *terms),
                F.lit(0.0),
                lambda acc, term: acc + term,
            )

        return 1 / (1 + F.exp(-let(text_statistics(text), compute_log_odds)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 based only on the text. Null text is treated as empty."""
        return with_struct_fields(
            docs, F.struct(self.probability(text_or_empty()).alias("score"))
        )


def text_statistics(text: Column) -> Column:
    """Return the ``STATISTICS`` of a text as a struct of doubles. All are 0 if the text has no words."""

    def compute_statistics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        n_words, n_lines = (
            F.greatest(F.size(items), F.lit(1)) for items in (words, lines)
        )
        values = (
            F.size(words).cast("double"),
            F.length(F.concat_ws("", words)) / n_words,
            F.size(F.array_distinct(words)) / n_words,
            F.size(words) / n_lines,
            F.size(F.array_distinct(lines)) / n_lines,
            *(
                F.size(find_matches(text, pattern)) / n_words
                for pattern in _COUNT_PATTERNS.values()
            ),
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(STATISTICS, values, strict=True))
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(
            find_matches(text, WORD_PATTERN).alias("words"),
            nonblank_lines.alias("lines"),
        ),
        compute_statistics,
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    most_fit_rows: int = 200_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``doc_id`` has a label of 0 or 1 in ``labels``.

    At most ``most_fit_rows`` labelled IDs are sampled by seeded hash. Null IDs, non-binary labels and IDs with
    conflicting labels are ignored, and repeated IDs are deduplicated. A larger ``penalty`` selects fewer rules. If
    either class is missing, the model has no rules and scores every text with the smoothed positive rate.
    """
    with scratch_scope(docs.sparkSession):
        examples = staged(
            _sample_training_examples(docs, labels, label_col, most_fit_rows, seed),
            "labelled-statistics",
        )
        n_rows, n_positives = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        examples = examples.coalesce(1 + n_rows // _FIT_ROWS_PER_TASK)
        rules = (
            _extract_tree_paths(examples, trees, depth, seed)
            if 0 < n_positives < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positives + 1) / (n_rows - n_positives + 1))
            )
        rule_features = F.array(
            *(_matches_rule(rule, F.col("statistics")).cast("double") for rule in rules)
        )
        lasso = LogisticRegression(
            elasticNetParam=1.0, regParam=penalty, maxIter=60, tol=1e-5
        )
        model = lasso.fit(
            examples.select("label", array_to_vector(rule_features).alias("features"))
        )
    weights = model.coefficients.toArray().tolist()
    weighted_rules = [
        (weight, rule) for weight, rule in zip(weights, rules, strict=True) if weight
    ]
    return RuleEnsemble(
        model.intercept, tuple(sorted(weighted_rules, key=lambda entry: -abs(entry[0])))
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    raw_labels = labels.select(
        "doc_id", quoted_col(label_col).cast("double").alias("label")
    )
    consistent_labels = (
        raw_labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    with_statistics = labelled_docs.select(
        "doc_id",
        "label",
        F.explode(F.array(text_statistics(text_or_empty()))).alias("statistics"),
    )
    return (
        with_statistics.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .drop("doc_id")
    )


def _extract_tree_paths(
    examples: DataFrame, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Fit a random forest and return its distinct paths, read from the node table that MLlib saves."""
    features = array_to_vector(
        F.array(*(F.col("statistics")[name] for name in STATISTICS))
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    )
    model_path = f"{create_scratch_folder(examples.sparkSession, 'rule-forest')}/model"
    forest.fit(examples.select("label", features.alias("features"))).save(model_path)
    node_rows = examples.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }

    def iter_subtree_rules(
        tree_id: int, node_id: int, parent_rule: Rule
    ) -> Iterator[Rule]:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return
        statistic, [threshold] = (
            STATISTICS[node["split"]["featureIndex"]],
            node["split"]["leftCategoriesOrThreshold"],
        )
        for child_id, above in ((node["leftChild"], False), (node["rightChild"], True)):
            # A deeper split on the same statistic and direction is stricter, so it replaces the earlier one.
            other_conditions = (
                condition
                for condition in parent_rule
                if (condition.statistic, condition.above) != (statistic, above)
            )
            rule = tuple(
                sorted([*other_conditions, Condition(statistic, above, threshold)])
            )
            yield rule
            yield from iter_subtree_rules(tree_id, child_id, rule)

    return sorted(
        {
            rule
            for tree_id in range(trees)
            for rule in iter_subtree_rules(tree_id, 0, ())
        }
    )


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)
