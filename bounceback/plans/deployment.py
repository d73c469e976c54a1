"""Model deployment jobs: probability calibration and a risk-ranked patient outreach worklist."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.clinical.feature_table import point_in_time_features
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.warehouse import Warehouse, warehouse_paths
from bounceback.columns import ENCOUNTER, GAP, LABEL, PATIENT
from bounceback.models import evaluation, splits
from bounceback.models.classifiers import Classifier
from bounceback.models.spec import DEFAULT_MODELS, UNVALIDATED_MODELS, ModelSpec
from bounceback.models.study import ClassifierStudy
from bounceback.operators.frames import literal_frame
from bounceback.operators.ordered import add_row_numbers
from bounceback.plans.end_to_end import run_discharge_model
from bounceback.sources.storage import JobOutput, create_scratch_folder, staged
from bounceback.sources.tables import extract_path, read_extract

# Scores are binned by rounding to this many decimals, which bounds the calibration input for any number of stays.
_CALIBRATION_DECIMALS = 2
# The splits that are neither used for fitting nor held out.
_UNFITTED_SETS = ("validation", "unused")


def _add_risk_rank(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``risk_rank`` by descending probability, breaking ties by ascending encounter key."""
    with_sort_key = scores.withColumn("falling", -F.col("probability"))
    return add_row_numbers(
        with_sort_key, [], ["falling", ENCOUNTER], "risk_rank", start=1
    ).drop("falling")


def _fit_calibration(study: ClassifierStudy) -> IsotonicRegressionModel:
    """Fit isotonic regression on the validation and unused splits, weighting each class to its pre-balancing size."""
    is_unfitted = F.col("set_name").isin(*_UNFITTED_SETS)
    classes = study.stays.where("set_name != 'holdout'").groupBy(LABEL)
    weights = classes.agg(
        F.try_divide(F.count("*"), F.count_if(is_unfitted)).alias("weight")
    )
    scores = study.booster.score(
        study.rows.where(is_unfitted), [ENCOUNTER, LABEL]
    ).join(F.broadcast(weights), LABEL)
    binned = scores.groupBy(
        F.round("probability", _CALIBRATION_DECIMALS).alias("probability")
    ).agg(
        F.expr(f"sum(weight * {LABEL}) / sum(weight) AS label"),
        F.sum("weight").alias("weight"),
    )
    # With no calibration data, these two endpoints make the model an identity mapping.
    endpoints = literal_frame(
        study.spark,
        [(0.0, 0.0, 1.0), (1.0, 1.0, 1.0)],
        "probability double, label double, w double",
    )
    isotonic = IsotonicRegression(
        featuresCol="probability", weightCol="weight", predictionCol="calibrated_risk"
    )
    return isotonic.fit(binned.union(endpoints))


def run_calibration(
    spark: SparkSession, path: str, output_folder: str, spec: ModelSpec = DEFAULT_MODELS
) -> DataFrame:
    """Save a calibrated booster as ``classifier``, and write the holdout's ``risks``, ``deciles`` and ``brier``."""
    study = ClassifierStudy(read_extract(spark, path), spec)
    output = JobOutput(spark, output_folder, [path], "calibration", spec)

    def train(folder: str) -> None:
        study.booster.save(spark, folder)
        _fit_calibration(study).save(f"{folder}/calibration")

    def score_holdout() -> DataFrame:
        model_path = output.files("classifier", train)
        holdout = study.rows.where("set_name = 'holdout'")
        scores = (
            Classifier.load(spark, model_path)
            .score(holdout, [ENCOUNTER, LABEL])
            .drop("prediction")
        )
        ranked = _add_risk_rank(
            IsotonicRegressionModel.load(f"{model_path}/calibration").transform(scores)
        )
        decile = F.expr(
            f"int(1 + 10 * (risk_rank - 1) DIV {max(splits.labelled_stays(holdout).count(), 1)})"
        )
        return ranked.withColumn("risk_decile", decile).drop("risk_rank")

    def summarize_by_decile() -> DataFrame:
        return risks.groupBy("risk_decile").agg(
            F.count("*").alias("stay_count"),
            F.avg("calibrated_risk").alias("mean_calibrated_risk"),
            F.avg(LABEL).alias("observed_rate"),
            F.try_divide(
                F.sum(LABEL), F.lit(risks.where(f"{LABEL} = 1").count())
            ).alias("readmission_share"),
        )

    risks = output.table("risks", score_holdout)
    brier_exprs = [
        f"avg(power({name} - {LABEL}, 2)) AS {name}_brier"
        for name in ("probability", "calibrated_risk")
    ]
    output.tables(
        deciles=summarize_by_decile, brier=partial(risks.selectExpr, *brier_exprs)
    )
    return risks


def run_worklist(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    study_spec: StudySpec = CARDIAC_STUDY,
    spec: ModelSpec = UNVALIDATED_MODELS,
) -> DataFrame:
    """Write ``worklist``: the stays still in their follow-up period, with their features, ranked by risk.

    The discharge model, saved under ``model``, is trained only on stays with complete follow-up.
    """
    output = JobOutput(
        spark, output_folder, warehouse_paths(folder), "worklist", study_spec, spec
    )
    scores = run_discharge_model(spark, folder, output.path("model"), study_spec, spec)
    as_of = study_spec.as_of
    extended_as_of = as_of + timedelta(study_spec.readmission_days + 1)
    scoring_spec = replace(
        study_spec,
        as_of=extended_as_of,
        last_admission=max(study_spec.last_admission, as_of),
    )
    in_follow_up = F.col("discharge_date") >= study_spec.discharged_before
    admitted_by_cutoff = F.col("admit_date") <= F.when(in_follow_up, as_of).otherwise(
        study_spec.last_admission
    )

    def build_worklist() -> DataFrame:
        features = point_in_time_features(
            Warehouse.at(spark, folder),
            scoring_spec,
            admitted_by_cutoff,
            only=in_follow_up,
        )
        recent_stays = staged(
            features.drop(GAP).withColumnRenamed(LABEL, "readmitted_so_far"), "recent"
        )
        risks = (
            Classifier.load(spark, output.path("model/classifier"))
            .score(recent_stays, [ENCOUNTER])
            .drop("prediction")
        )
        test_scores = scores.where("set_name = 'test'").withColumn(
            "model_name", F.lit("booster")
        )
        test_auc = evaluation.summary(test_scores, {"booster": ["test"]}).first()["auc"]
        return recent_stays.join(_add_risk_rank(risks), ENCOUNTER).withColumn(
            "test_auc", F.lit(test_auc).cast("double")
        )

    return output.table("worklist", build_worklist)


def risk_calibration_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return each holdout stay's raw score, its risk calibrated to the readmission base rate, and its decile."""
    return run_calibration(
        spark, extract_path(folder), create_scratch_folder(spark, "calibration")
    )


def recent_discharge_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardiac stays discharged in the last 30 days, ranked by descending readmission risk."""
    worklist = run_worklist(spark, folder, create_scratch_folder(spark, "worklist"))
    output_columns = (
        "discharge_date",
        "readmitted_so_far",
        "probability",
        "risk_rank",
        "test_auc",
    )
    return worklist.select(ENCOUNTER, PATIENT, *output_columns)
