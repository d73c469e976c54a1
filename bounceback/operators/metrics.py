"""Evaluation metrics for multiple models or scores at once.

Classification metrics expect a 0/1 ``label`` and either a 0/1 ``prediction`` or a non-null ``score``.
``by`` lists the grouping columns that identify each model, score or dataset.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.numbers import double_array, is_finite
from bounceback.operators.frames import unpivot_array
from bounceback.operators.ordered import fold_preceding, total
from bounceback.operators.skew import find_hot_keys, salted_join

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "true_negatives": (0, 0),
    "false_negatives": (1, 0),
}


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, the four confusion matrix counts and ``accuracy`` per group."""
    cells = (
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    counts = predictions.groupBy(*by).agg(F.count("*").alias("row_count"), *cells)
    return counts.withColumn(
        "accuracy", F.expr("try_divide(true_positives + true_negatives, row_count)")
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, one for each pair of true and predicted labels, including zero counts."""
    cells = ", ".join(
        f"{label}, {prediction}, {name}"
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    counts = confusion_counts(predictions, by)
    return counts.selectExpr(
        *by, f"stack(4, {cells}) AS (true_label, predicted_label, row_count)"
    )


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics(tp: str, fp: str, fn: str) -> list[str]:
    """Build SQL expressions for one class's precision, recall, F1 and support."""
    return [
        _ratio(tp, f"{tp} + {fp}"),
        _ratio(tp, f"{tp} + {fn}"),
        _ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        f"({tp} + {fn})",
    ]


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages. 0/0 yields 0."""
    *neg_metrics, neg_support = _class_metrics(
        "true_negatives", "false_negatives", "false_positives"
    )
    *pos_metrics, pos_support = _class_metrics(
        "true_positives", "false_positives", "false_negatives"
    )
    metric_pairs = list(zip(neg_metrics, pos_metrics, strict=True))
    weighted_avgs = (
        _ratio(f"{neg} * {neg_support} + {pos} * {pos_support}", "row_count")
        for neg, pos in metric_pairs
    )
    rows = [
        ["'0'", *neg_metrics, neg_support],
        ["'1'", *pos_metrics, pos_support],
        [
            "'macro avg'",
            *(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs),
            "row_count",
        ],
        ["'weighted avg'", *weighted_avgs, "row_count"],
    ]
    cells = ", ".join(cell for row in rows for cell in row)
    return confusion_counts(predictions, by).selectExpr(
        *by,
        f"stack({len(rows)}, {cells}) AS (class_name, precision_score, recall_score, f1_score, support_count)",
        "coalesce(accuracy, 0D) AS accuracy",
    )


def _counts_by_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, with class counts at and above that score.

    ``pairs_right`` counts concordant pairs: a negative at this score and a positive with a higher one.
    Ties count as half. Equal scores are aggregated before the shuffle, so ties cause no skew.
    """
    counts = predictions.groupBy(*by, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    running_totals = {
        "positives_above": total(F.col("positives")),
        "negatives_above": total(F.col("negatives")),
        "scores_above": total(F.lit(1)),
    }
    thresholds = fold_preceding(
        counts, by, ["score"], running_totals, descending=True
    ).fillna(0, list(running_totals))
    return thresholds.withColumn(
        "pairs_right", F.expr("negatives * (positives_above + positives / 2)")
    )


def _class_totals() -> list[Column]:
    return [
        F.sum("positives").alias("positive_count"),
        F.sum("negatives").alias("negative_count"),
    ]


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, distinct score count and class counts per group. AUC is null if a class is absent."""
    thresholds = _counts_by_threshold(predictions, by)
    return thresholds.groupBy(*by).agg(
        F.expr(
            "try_divide(sum(pairs_right), double(sum(positives)) * sum(negatives)) AS auc"
        ),
        F.count("*").alias("distinct_scores"),
        *_class_totals(),
    )


def roc_curves(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve of each group that has both classes.

    Each curve contains the origin and one point per distinct score, with the cumulative area up to that point.
    """
    thresholds = _counts_by_threshold(predictions, by)
    hot_keys = find_hot_keys(thresholds, by)
    totals = (
        thresholds.groupBy(*by)
        .agg(*_class_totals())
        .where("positive_count > 0 AND negative_count > 0")
    )
    thresholds = fold_preceding(
        thresholds,
        by,
        ["score"],
        {"pairs_above": total(F.col("pairs_right"))},
        descending=True,
        hot=hot_keys,
    )
    points = salted_join(thresholds, totals, by, "inner", hot_keys, "score").selectExpr(
        *by,
        "scores_above + 1 AS point_index",
        "score AS threshold",
        "(negatives_above + negatives) / negative_count AS false_positive_rate",
        "(positives_above + positives) / positive_count AS true_positive_rate",
        "(coalesce(pairs_above, 0) + pairs_right) / (double(positive_count) * negative_count) AS area_so_far",
    )
    return points.union(totals.selectExpr(*by, "0L", "double(NULL)", "0D", "0D", "0D"))


def approximate_auc(
    labelled_df: DataFrame, score_cols: Sequence[str], num_bins: int = 256
) -> DataFrame:
    """Approximate ``roc_auc`` for several score columns, keyed by ``position``, to within about ``0.5 / num_bins``.

    Scores are bucketed at quantiles of the positive class, and each quantile value gets its own bucket.
    Only pairs within a bucket between two quantiles can be misranked, and such a bucket holds at most
    about ``1 / num_bins`` of the positives, regardless of ties. Non-finite scores are skipped.
    The input is scanned twice, so it should be materialized.
    """
    values = unpivot_array(labelled_df, double_array(score_cols), "label").where(
        is_finite(F.col("value"))
    )
    values = values.withColumn("value", F.col("value") + 0.0)
    probabilities = ", ".join(f"{step / num_bins}D" for step in range(num_bins + 1))
    quantiles = F.expr(
        f"percentile_approx(value, array({probabilities}), {40 * num_bins})"
    )
    score_quantiles = (
        values.where("label = 1").groupBy("position").agg(quantiles).collect()
    )
    edges = {
        edge + 0.0
        for _, cuts in score_quantiles
        for cut in cuts
        for edge in (cut, math.nextafter(cut, math.inf))
    }
    bucketizer = Bucketizer(
        splits=sorted(edges | {-math.inf, 0.0, math.inf}),
        inputCol="value",
        outputCol="bucket",
    )
    return roc_auc(
        bucketizer.transform(values).withColumn("score", F.col("bucket").cast("int")),
        ["position"],
    )


def regression_metrics(residual: Column) -> list[Column]:
    """Return aggregate expressions for MSE, RMSE, and mean and maximum absolute residual."""
    abs_error = F.abs(residual.cast("double"))
    return [
        F.avg(abs_error * abs_error).alias("mse"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(abs_error).alias("mean_absolute_residual"),
        F.max(abs_error).alias("max_absolute_residual"),
    ]
