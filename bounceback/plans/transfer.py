"""External validation: evaluate a model trained on the local warehouse against another hospital's extract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.clinical.feature_table import standard_cohort, standard_features
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.warehouse import Warehouse, warehouse_paths
from bounceback.columns import (
    CATEGORIES,
    ENCOUNTER,
    FEATURE_TABLE,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from bounceback.models import evaluation
from bounceback.models.classifiers import Classifier
from bounceback.models.spec import DEFAULT_MODELS, ModelSpec
from bounceback.models.splits import labelled_rows
from bounceback.operators.drift import feature_drift
from bounceback.operators.frames import union_all, unpivot_array
from bounceback.operators.profiling import text_values
from bounceback.plans.end_to_end import run_risk_scoring
from bounceback.sources.schemas import enforce_schema
from bounceback.sources.storage import JobOutput, create_scratch_folder, staged
from bounceback.sources.tables import read_extract_from_folder, extract_path


def run_external_validation(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    study_spec: StudySpec = CARDIAC_STUDY,
    spec: ModelSpec = DEFAULT_MODELS,
) -> DataFrame:
    """Train on the warehouse (outputs under ``own``), then write the external extract's ``scores`` and ``comparison``.

    The extract is never used in training. ``foreign_categories`` counts each stay's categorical values unseen locally.
    """
    input_paths = [*warehouse_paths(folder), extract_path(folder)]
    output = JobOutput(
        spark, output_folder, input_paths, "external validation", study_spec, spec
    )
    external_df = read_extract_from_folder(spark, folder)
    enforce_schema(
        external_df,
        {name: FEATURE_TABLE[name] for name in FEATURES},
        "the other hospital's features",
    )
    local_scores_df = run_risk_scoring(
        spark, folder, output.path("own"), study_spec, spec
    )

    def score_external_stays() -> DataFrame:
        local_df = output.read("own/feature_table")
        # Stage the values so Spark can broadcast them based on file size, or else split skewed keys in a shuffle join.
        known_values_df = staged(
            text_values(local_df, CATEGORIES).distinct(), "own-values"
        )
        external_values_df = unpivot_array(
            external_df, F.array(*CATEGORIES), ENCOUNTER
        ).where("value IS NOT NULL")
        unseen_by_stay = external_values_df.join(
            known_values_df, ["position", "value"], "left_anti"
        ).groupBy(ENCOUNTER)
        unseen_counts_df = unseen_by_stay.agg(
            F.count_distinct("position").cast("int").alias("foreign_categories")
        )
        scored_df = Classifier.load(spark, output.path("own/classifier")).score(
            external_df, [ENCOUNTER, LABEL]
        )
        with_counts_df = scored_df.join(unseen_counts_df, ENCOUNTER, "left").fillna(
            0, ["foreign_categories"]
        )
        return with_counts_df.select(
            ENCOUNTER, LABEL, "foreign_categories", "probability", "prediction"
        )

    external_scores_df = output.table("scores", score_external_stays)
    labelled_df = labelled_rows(external_scores_df).withColumn(
        "set_name", F.lit("other_hospital")
    )
    eval_df = union_all(
        [local_scores_df.where("set_name = 'holdout'"), labelled_df]
    ).withColumn("model_name", F.lit("booster"))
    output.table(
        "comparison",
        partial(
            evaluation.summary, eval_df, {"booster": ["holdout", "other_hospital"]}
        ),
    )
    return external_scores_df


def cross_hospital_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Score the readmission risk of every external stay with a booster trained only on local data."""
    return run_external_validation(
        spark, folder, create_scratch_folder(spark, "external-validation")
    )


def cross_hospital_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between the local and external hospitals."""
    warehouse = Warehouse.at(spark, folder)
    local_df = staged(
        standard_features(warehouse, standard_cohort(warehouse)), "own-stays"
    )
    external_df = staged(
        read_extract_from_folder(spark, folder).distinct(), "other-stays"
    )
    return feature_drift(local_df, external_df, NUMERIC_FEATURES, CATEGORIES)
