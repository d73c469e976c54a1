"""Risk-adjusted readmission rates by provider, and classifier performance by subgroup."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.clinical.cohort import COHORT_TABLES
from bounceback.clinical.feature_table import case_mix
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.stays import is_readmission_eligible
from bounceback.clinical.warehouse import Warehouse, warehouse_paths
from bounceback.columns import CATEGORIES, ENCOUNTER, LABEL, PATIENT
from bounceback.models.groups import (
    CASE_MIX,
    accuracy_by_group,
    adjusted_rates,
    group_names,
    out_of_fold_scores,
)
from bounceback.models.spec import DEFAULT_MODELS, ModelSpec
from bounceback.plans.extraction import require_unique_encounters, publish_feature_table
from bounceback.session import create_wide_table_session
from bounceback.sources.storage import JobOutput, create_scratch_folder
from bounceback.sources.tables import read_parquet

_PROVIDERS = ("hospital_service", "discharge_department_type")


def run_risk_adjustment(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Write ``case_mix`` for the point-in-time stays and ``adjusted_rates`` by service and department."""
    output = JobOutput(
        spark,
        output_folder,
        warehouse_paths(folder, COHORT_TABLES),
        "risk adjustment",
        spec,
    )

    def build_case_mix() -> DataFrame:
        return case_mix(Warehouse.at(spark, folder), spec).select(
            ENCOUNTER, LABEL, *_PROVIDERS, *CASE_MIX
        )

    case_mix_df = output.table("case_mix", build_case_mix, require_unique_encounters)
    return output.table(
        "adjusted_rates", partial(adjusted_rates, case_mix_df, _PROVIDERS)
    )


def run_subgroup_audit(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    study_spec: StudySpec = CARDIAC_STUDY,
    spec: ModelSpec = DEFAULT_MODELS,
) -> DataFrame:
    """Write out-of-fold booster ``scores`` for all services (folds split by patient) and an ``audit`` by subgroup.

    The subgroups are all stays, stays in included services, stays in excluded services, and each categorical value.
    """
    output = JobOutput(
        spark,
        output_folder,
        warehouse_paths(folder),
        "subgroup audit",
        study_spec,
        spec,
    )
    wide_session = create_wide_table_session(spark)
    warehouse = Warehouse.at(wide_session, folder)
    publish_feature_table(output, warehouse, replace(study_spec, excluded_services=()))
    features_df = read_parquet(wide_session, output.path("feature_table"))

    def score_stays() -> DataFrame:
        eligibility = (
            F.when(is_readmission_eligible(study_spec), "included")
            .otherwise("excluded")
            .alias("standing")
        )
        scored_df = out_of_fold_scores(
            features_df, [ENCOUNTER, PATIENT, LABEL, *CATEGORIES], spec
        )
        return scored_df.join(
            warehouse.table("admissions").select(ENCOUNTER, eligibility), ENCOUNTER
        )

    subgroups = group_names(CATEGORIES, F.lit("all"), F.col("standing"))
    return output.table(
        "audit",
        partial(accuracy_by_group, output.table("scores", score_stays), subgroups),
    )


def risk_adjusted_readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each service line's and discharging department's readmissions against those that its case mix predicts."""
    return run_risk_adjustment(
        spark, folder, create_scratch_folder(spark, "risk-adjustment")
    )


def subgroup_accuracy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booster's accuracy and AUC on unseen patients, for excluded services and each categorical value."""
    return run_subgroup_audit(
        spark, folder, create_scratch_folder(spark, "subgroup-audit")
    )
