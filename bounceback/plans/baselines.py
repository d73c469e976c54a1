"""Rule-based and single-feature baselines that a trained model should outperform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.columns import ENCOUNTER, LABEL, NUMERIC_FEATURES, SCORES
from bounceback.functions.numbers import double_array, finite_or_zero, flag
from bounceback.models.splits import labelled_stays
from bounceback.operators import metrics
from bounceback.operators.frames import name_at, unpivot_array, fill_missing_groups
from bounceback.sources.storage import checkpoint_rows
from bounceback.sources.tables import read_extract_from_folder, read_table


def _labelled(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    return (
        labelled_stays(read_extract_from_folder(spark, folder), columns)
        .withColumnRenamed(LABEL, "label")
        .drop(ENCOUNTER)
    )


def _high_lace_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder, ["lace"]).withColumn(
        "prediction", flag(F.col("lace") == "high")
    )


def _features_as_scores(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> DataFrame:
    values = unpivot_array(
        _labelled(spark, folder, features), double_array(features), "label"
    )
    return values.withColumn("score", finite_or_zero(F.col("value")))


def lace_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of the clinical rule that a high LACE band predicts readmission."""
    return metrics.confusion_matrix(
        _high_lace_predictions(spark, folder)
    ).withColumnRenamed("row_count", "stay_count")


def lace_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy of the high-LACE rule, in the format used for the models."""
    return metrics.classification_report(_high_lace_predictions(spark, folder))


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """How well each numeric feature alone ranks readmissions. A very high area points to a leak."""
    aucs = metrics.roc_auc(
        _features_as_scores(spark, folder, NUMERIC_FEATURES), ["position"]
    )
    feature_aucs = fill_missing_groups(
        aucs,
        enumerate(NUMERIC_FEATURES),
        "position int, column_name string",
        ["distinct_scores"],
    )
    return feature_aucs.select("column_name", "auc", "distinct_scores")


def workload_score_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC curve and cumulative AUC of each workload score as a predictor of readmission."""
    curves = metrics.roc_curves(
        _features_as_scores(spark, folder, SCORES), ["position"]
    )
    return curves.select(name_at(SCORES).alias("score_name"), "*").drop("position")


def approx_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each workload score's ROC AUC to within about 0.002, without sorting the scores."""
    aucs = metrics.approximate_auc(
        checkpoint_rows(_labelled(spark, folder, SCORES)), SCORES
    )
    count_columns = ["positive_count", "negative_count"]
    score_aucs = fill_missing_groups(
        aucs, enumerate(SCORES), "position int, score_name string", count_columns
    )
    return score_aucs.select(
        "score_name", *count_columns, F.col("auc").alias("auc_estimate")
    )


def expected_length_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for the warehouse's expected length of stay, per actual length and overall."""
    actual = F.col("inpatient_length_of_stay_in_days")
    residual = actual - F.col("expected_inpatient_length_of_stay_in_days")
    stays = read_table(spark, folder, "admissions").select(
        actual.alias("length_group"), residual.alias("residual")
    )
    agg_exprs = [
        F.count("*").alias("stay_count"),
        *metrics.regression_metrics(F.col("residual")),
    ]
    errors = (
        stays.dropna().rollup("length_group").agg(*agg_exprs).where("stay_count > 0")
    )
    return errors.withColumn(
        "length_group", F.expr("coalesce(string(length_group), 'all')")
    )
