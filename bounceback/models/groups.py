"""Comparing groups of stays: their readmissions against those expected, and how well a classifier serves each."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.columns import ALL_COMORBIDITIES, LABEL, PATIENT, numeric_features
from bounceback.functions.numbers import double_array
from bounceback.models import splits
from bounceback.models.classifiers import Classifier, EncodedSet, fit_booster
from bounceback.models.encoding import Encoder
from bounceback.models.spec import ModelSpec
from bounceback.operators.frames import union_all
from bounceback.operators.metrics import confusion_counts, roc_auc
from bounceback.session import run_in_parallel
from bounceback.sources.storage import checkpoint_rows

# Risk-adjustment features: patient characteristics, as opposed to the care the hospital provides.
CASE_MIX = ("age", "total_admits_within_last_year", *ALL_COMORBIDITIES)


def group_names(columns: Sequence[str], *extra_names: Column) -> Column:
    """Explode each stay into one ``group_name`` per column: ``column=value``, or just the column name if null."""
    return F.explode(
        F.array(
            *(F.concat_ws("=", F.lit(name), name) for name in columns), *extra_names
        )
    ).alias("group_name")


def adjusted_rates(
    stays: DataFrame, by: Sequence[str], inputs: Sequence[str] = CASE_MIX
) -> DataFrame:
    """Per group of the stored stays: observed and expected readmissions, their ratio, and that times the overall rate.

    A stay's risk comes from one logistic model of the unscaled inputs, fitted to all stays. Half the sum of its squared
    coefficients is added to the summed log loss, which keeps a rare comorbidity from deciding a risk alone. Without
    both labels there is no model, and all that is expected is null.
    """
    num_stays, positives = stays.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).first()
    risk = F.lit(None).cast("double")
    if 0 < positives < num_stays:
        stays = stays.withColumn("features", array_to_vector(double_array(inputs)))
        # MLlib adds the penalty to the mean loss, so scale it by the row count.
        lr = LogisticRegression(
            labelCol=LABEL,
            regParam=1 / num_stays,
            standardization=False,
            maxIter=500,
            tol=1e-10,
        )
        stays = lr.fit(stays).transform(stays)
        risk = vector_to_array("probability")[1]
    counts = (
        stays.select(LABEL, risk.alias("risk"), *by)
        .select(LABEL, "risk", group_names(by))
        .groupBy("group_name")
        .agg(
            F.count("*").alias("stay_count"),
            F.count_if(F.col(LABEL) == 1).alias("readmit_count"),
            F.sum("risk").alias("expected_count"),
        )
    )
    ratio = F.try_divide("readmit_count", "expected_count")
    return counts.withColumns(
        {
            "observed_to_expected": ratio,
            "adjusted_rate": ratio * (positives / max(num_stays, 1)),
        }
    )


def out_of_fold_scores(
    stays: DataFrame, keep: Sequence[str], spec: ModelSpec
) -> DataFrame:
    """Return the ``keep`` columns, ``fold`` and out-of-fold booster score for each of the materialized stays.

    Patients are split evenly across folds, so none leaks into the encoder or model that scores them. Each model trains
    on the positives and undersampled negatives, and predicts a probability of 0.5 if either class is missing.
    """
    patients = checkpoint_rows(stays.select(PATIENT).distinct())
    with_folds = stays.withColumn(
        "fold", splits.assign_folds(patients, spec.folds, spec.seed, PATIENT)
    )

    def score_fold(fold: int) -> DataFrame:
        train_stays = with_folds.where(F.col("fold") != fold)
        balanced = train_stays.where(
            splits.undersample_condition(train_stays, spec.seed, spec.negatives)
        )
        train = EncodedSet.of(balanced, Encoder.fit(balanced, numeric_features(stays)))
        booster = (
            fit_booster(train, spec.rounds, spec)
            if train.has_both_classes
            else Classifier(train.encoder, None)
        )
        return booster.score(with_folds.where(F.col("fold") == fold), [*keep, "fold"])

    return union_all(
        run_in_parallel(
            stays.sparkSession,
            *(partial(score_fold, fold) for fold in range(spec.folds))
        )
    )


def accuracy_by_group(scores: DataFrame, names: Column) -> DataFrame:
    """For each of the ``group_names``: its stays and readmissions, right and wrong alarms, accuracy and exact AUC."""
    exploded = scores.select(
        names,
        F.col(LABEL).alias("label"),
        "prediction",
        F.col("probability").alias("score"),
    )
    metrics = confusion_counts(exploded, ["group_name"]).join(
        roc_auc(exploded, ["group_name"]), "group_name"
    )
    counts = (
        "row_count AS stay_count",
        "positive_count AS readmit_count",
        "true_positives",
        "false_positives",
    )
    return metrics.selectExpr("group_name", *counts, "accuracy", "auc")
