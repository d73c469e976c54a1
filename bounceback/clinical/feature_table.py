"""Build the standard and point-in-time feature tables, each with one row per cohort stay.

The cohort is materialized once and reused by every feature group. Each fact table is scanned once and
aggregated to one row per patient or encounter before it is joined, which prevents join fan-out.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical import (
    charting,
    diagnoses,
    procedures,
    readmissions,
    utilization,
)
from bounceback.clinical.attributes import recode_categories
from bounceback.clinical.cohort import COHORT_TABLES, admit_counts, select_cohort
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import (
    ALL_COMORBIDITIES,
    COMORBIDITIES,
    DATES,
    ENCOUNTER,
    FEATURE_TABLE,
    GAP,
    PATIENT,
    POINT_IN_TIME_TABLE,
    TARGETS,
)
from bounceback.functions.dates import date_key
from bounceback.operators.frames import left_join_all, fill_missing_groups
from bounceback.operators.skew import fits_broadcast
from bounceback.sources.schemas import WAREHOUSE_TABLES
from bounceback.sources.storage import staged

# Recoded dispositions after which no readmission can be observed: death, and transfer to acute care.
_UNOBSERVABLE_DISPOSITIONS = ("Expired", "Acute")


def _materialize_cohort(
    warehouse: Warehouse, spec: StudySpec, grouper: Callable[[Warehouse], DataFrame]
) -> DataFrame:
    """Materialize the cohort with its recoded categories and diagnosis features."""
    cohort = select_cohort(
        warehouse,
        spec,
        diagnoses.cohort_encounter_features(warehouse, grouper(warehouse)),
    )
    feature_columns = [name for name in cohort.columns if name in FEATURE_TABLE]
    recoded = recode_categories(
        warehouse, cohort.selectExpr(*feature_columns, "group_bits")
    )
    return warehouse.store_by_encounter(recoded, "cohort")


def standard_cohort(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Materialize and return the input cohort for ``standard_features``."""
    warehouse.open(*WAREHOUSE_TABLES)
    return _materialize_cohort(
        warehouse, spec, diagnoses.first_match_comorbidity_groups
    )


def _point_in_time_cohort(warehouse: Warehouse, spec: StudySpec) -> DataFrame:
    """Return the cohort for the point-in-time table, with category spellings normalized."""
    cohort = _materialize_cohort(warehouse, spec, diagnoses.all_comorbidity_groups)
    return cohort.where(
        ~F.col("discharge_disposition").isin(*_UNOBSERVABLE_DISPOSITIONS)
    ).withColumns(
        {
            "hospital_service": F.expr(
                "IF(hospital_service = 'Unknwon', 'Unknown', hospital_service)"
            ),
            "payor_financial_class": F.upper("payor_financial_class"),
        }
    )


def _patient_feature_groups(
    warehouse: Warehouse, cohort: DataFrame, spec: StudySpec
) -> dict[str, DataFrame]:
    pruned_warehouse = utilization.prune_visits_to_lookback(warehouse, spec)
    return {
        "ed_visit_counts": utilization.ed_visit_counts(pruned_warehouse, cohort, spec),
        "missed_visit_counts": utilization.missed_visit_counts(
            pruned_warehouse, cohort, spec
        ),
        "transplant_flags": procedures.transplant_recipients(warehouse),
    }


def in_stay_feature_groups(
    warehouse: Warehouse, cohort: DataFrame, spec: StudySpec
) -> dict[str, DataFrame]:
    """Build the feature groups derived from events during each stay.

    Only the study period is read, and most non-cohort encounters are filtered out before the shuffle.
    """

    def in_period(column: str) -> Column:
        return (F.col(column) >= date_key(spec.first_admission)) & (
            F.col(column) < date_key(spec.discharged_before)
        )

    warehouse = warehouse.filtered(
        procedure_events=in_period("procedure_start_date_key"),
        flowsheet_values=in_period("date_key"),
        acuity_scores=in_period("score_date_key"),
    )
    return {
        "assist_device_stays": procedures.assist_device_stays(
            warehouse, cohort, sieve=True
        ),
        "latest_lace_bands": charting.lace_bands(warehouse, cohort, sieve=True),
        "latest_acuity_scores": charting.latest_acuity(warehouse, cohort, sieve=True),
    }


def _conform_to_schema(
    stays: DataFrame, schema: Mapping[str, str], keep_null: str | None = None
) -> DataFrame:
    """Select the schema's columns in order, filling numeric nulls with 0 except in ``keep_null``.

    Unlike ``fillna``, this preserves NaN.
    """
    return stays.selectExpr(
        *(
            (
                name
                if dtype in ("string", "date") or name == keep_null
                else f"coalesce({name}, 0) AS {name}"
            )
            for name, dtype in schema.items()
        )
    )


def standard_features(
    warehouse: Warehouse, cohort: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Build the 70 standard columns for ``standard_cohort``, or for all cohort stays of a subset of patients.

    The label is backward-looking, and patient-level columns include later stays. The table is meant for
    retrospective analysis; use ``point_in_time_features`` for prediction.
    """
    history = readmissions.admission_history(warehouse, cohort, spec)
    history = staged(
        readmissions.with_backward_labels(warehouse, history, spec).drop(*DATES),
        "history",
    )
    by_patient = [
        utilization.patient_utilization(history),
        *_patient_feature_groups(warehouse, cohort, spec).values(),
    ]
    labels = history.where("in_cohort = 1").select(
        ENCOUNTER, *TARGETS, "prior_admit_within_one_year"
    )

    # Join on encounter first, while the cohort still has its stored partitioning.
    stays = left_join_all(
        cohort,
        ENCOUNTER,
        [*in_stay_feature_groups(warehouse, cohort, spec).values(), labels],
    )
    stays = warehouse.join_by_patient(
        stays, left_join_all(admit_counts(cohort), PATIENT, by_patient)
    )
    return _conform_to_schema(
        diagnoses.with_flags(stays.fillna("0", ["lace"]), COMORBIDITIES), FEATURE_TABLE
    )


def features_for_patient_subset(
    warehouse: Warehouse, stays: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Build ``standard_features`` for a patient subset of the materialized cohort. Cost scales with subset size.

    Reads are limited to the date range those stays need. If the stays are small enough to broadcast, other
    patients' rows are filtered out before aggregation.
    """
    stay_count, first_admit, last_admit = stays.agg(
        F.count("*"), F.min("admit_date"), F.max("admit_date")
    ).first()
    if stay_count:
        spec = replace(spec, first_admission=first_admit, last_admission=last_admit)
    if fits_broadcast(stays.sparkSession, stay_count):
        warehouse = warehouse.only(
            stays, ENCOUNTER, "flowsheet_values", "acuity_scores"
        )
        warehouse = warehouse.only(
            stays, PATIENT, "admissions", "ed_visits", "outpatient_visits"
        )
    return standard_features(warehouse, stays, spec)


def point_in_time_features(
    warehouse: Warehouse,
    spec: StudySpec = CARDIAC_STUDY,
    criterion: Column | str = "true",
    only: Column | None = None,
) -> DataFrame:
    """Build the feature table for prediction, with a forward-looking label and no leakage from later encounters.

    It also excludes deaths and acute transfers, flags every comorbidity group of a code (adding lymphoma as
    a 71st column), distinguishes unknown from high LACE bands, and normalizes category spellings.
    ``criterion`` is an additional inclusion predicate. ``only`` selects which stays to build without changing
    their feature values. If that subset is small enough to broadcast, other patients' rows are not shuffled.
    """
    warehouse.open(*WAREHOUSE_TABLES)
    cohort = _point_in_time_cohort(warehouse, spec).where(criterion)
    cohort_history = cohort.select(ENCOUNTER, PATIENT, *DATES)
    if only is not None:
        cohort = cohort.where(only)
        if fits_broadcast(cohort.sparkSession, cohort.count()):
            warehouse = warehouse.only(
                cohort, PATIENT, "admissions", "ed_visits", "outpatient_visits"
            )
            cohort_history = cohort_history.join(
                F.broadcast(cohort.select(PATIENT)), PATIENT, "left_semi"
            )
    # Patient-level joins shuffle only these four columns; the wide rows are shuffled once, by encounter.
    stay_dates = cohort.select(ENCOUNTER, PATIENT, *DATES)
    as_of_admission = utilization.with_recent_visits(
        utilization.prune_visits_to_lookback(warehouse, spec), stay_dates, spec
    )
    as_of_admission = utilization.with_prior_year(warehouse, as_of_admission, spec)
    as_of_discharge = procedures.with_transplants_to_date(
        warehouse, utilization.with_cumulative_admits(warehouse, cohort_history)
    )
    feature_groups = [
        readmissions.forward_labels(warehouse, spec).select(ENCOUNTER, *TARGETS),
        as_of_admission.drop(PATIENT, *DATES),
        as_of_discharge.drop(PATIENT, *DATES),
        *in_stay_feature_groups(warehouse, cohort, spec).values(),
    ]
    stays = left_join_all(cohort, ENCOUNTER, feature_groups).withColumn(
        "lace", charting.lace_or_unknown()
    )
    return _conform_to_schema(
        diagnoses.with_flags(stays, ALL_COMORBIDITIES),
        POINT_IN_TIME_TABLE,
        keep_null=GAP,
    )


def case_mix(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return the point-in-time cohort with labels, categories, age, prior-year utilization and comorbidities.

    Requires only the tables used for cohort selection.
    """
    warehouse.open(*COHORT_TABLES)
    cohort = _point_in_time_cohort(warehouse, spec)
    prior_year = utilization.with_prior_year(
        warehouse, cohort.select(ENCOUNTER, PATIENT, "admit_date"), spec
    )
    labels = readmissions.forward_labels(warehouse, spec).select(ENCOUNTER, *TARGETS)
    stays = left_join_all(
        cohort, ENCOUNTER, [labels, prior_year.drop(PATIENT, "admit_date")]
    )
    return diagnoses.with_flags(stays, ALL_COMORBIDITIES)


def feature_group_coverage(
    warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Count the cohort stays and patients each feature group covers, exposing gaps that zero-filling hides."""
    cohort = staged(
        select_cohort(warehouse, spec).select(ENCOUNTER, PATIENT, *DATES), "cohort"
    )
    by_patient = _patient_feature_groups(warehouse, cohort, spec)
    by_stay = in_stay_feature_groups(warehouse, cohort, spec)
    by_stay["hospital_problem_counts"] = diagnoses.hospital_problem_counts(
        warehouse, cohort
    )

    def add_coverage_flags(
        df: DataFrame, key: str, groups: Mapping[str, DataFrame]
    ) -> DataFrame:
        return left_join_all(
            df,
            key,
            (group.selectExpr(key, f"1 AS {name}") for name, group in groups.items()),
        )

    stays = add_coverage_flags(cohort, ENCOUNTER, by_stay)
    patients = stays.groupBy(PATIENT).agg(
        F.count("*").alias("stays"), *(F.count(name).alias(name) for name in by_stay)
    )
    stack_args = [f"'{name}', {name}" for name in by_stay] + [
        f"'{name}', nvl2({name}, stays, 0)" for name in by_patient
    ]
    unpivoted = add_coverage_flags(patients, PATIENT, by_patient).selectExpr(
        "stays",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (block_name, covered)",
    )
    coverage = unpivoted.groupBy("block_name").agg(
        F.sum("covered").alias("covered_stays"),
        F.expr("count_if(covered > 0) AS covered_patients"),
        F.expr("sum(covered) / sum(stays) AS covered_share"),
    )
    group_names = [(name,) for name in (*by_patient, *by_stay)]
    return fill_missing_groups(
        coverage,
        group_names,
        "block_name string",
        ["covered_stays", "covered_patients"],
    )
