"""Sensitivity analysis of the study's age limit, exclusion criteria and lookback windows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.variants import VARIANT_TABLES, variant_metrics
from bounceback.clinical.warehouse import Warehouse, warehouse_paths
from bounceback.operators.frames import literal_frame
from bounceback.sources.schemas import to_ddl
from bounceback.sources.storage import JobOutput, create_scratch_folder

# StudySpec overrides for each scenario.
SENSITIVITY_SCENARIOS = {
    "default": {},
    "age_65": {"adult_age": 65},
    "all_dispositions": {"excluded_dispositions": ()},
    "all_services": {"excluded_services": ()},
    "short_lookbacks": {
        "history_days": 180,
        "ed_lookback_days": 30,
        "missed_visit_lookback_days": 90,
    },
}
_PARAMETER_TYPES = {
    "adult_age": "int",
    "excluded_dispositions": "array<string>",
    "excluded_services": "array<string>",
    "history_days": "int",
    "ed_lookback_days": "int",
    "missed_visit_lookback_days": "int",
}


def run_sensitivity_study(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    spec: StudySpec = CARDIAC_STUDY,
) -> DataFrame:
    """Write ``comparison``: the cohort size, readmission rate and mean lookback features for five scenarios.

    Each row includes its scenario's parameters. All scenarios share one cohort selection and one pass over the visits.
    """
    output = JobOutput(
        spark,
        output_folder,
        warehouse_paths(folder, VARIANT_TABLES),
        "sensitivity study",
        spec,
    )
    scenarios = {
        name: replace(spec, **overrides)
        for name, overrides in SENSITIVITY_SCENARIOS.items()
    }

    def compare_scenarios() -> DataFrame:
        rows = [
            (name, *(getattr(scenario, field) for field in _PARAMETER_TYPES))
            for name, scenario in scenarios.items()
        ]
        parameters_df = literal_frame(
            spark, rows, f"setting_name string, {to_ddl(_PARAMETER_TYPES)}"
        )
        return variant_metrics(Warehouse.at(spark, folder), scenarios).join(
            parameters_df, "setting_name"
        )

    return output.table("comparison", compare_scenarios)


def cohort_sensitivity_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cohorts and readmission rates with a higher age limit, each exclusion removed, or shorter lookbacks."""
    return run_sensitivity_study(
        spark, folder, create_scratch_folder(spark, "sensitivity")
    ).drop(*_PARAMETER_TYPES)
