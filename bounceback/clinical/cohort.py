"""Select the study cohort and report attrition for each inclusion criterion."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical import attributes
from bounceback.clinical.diagnoses import cohort_encounters
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.stays import with_dates
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ADMIT_KEY, DISCHARGE_KEY, ENCOUNTER, PATIENT
from bounceback.functions.dates import date_key, is_real_date
from bounceback.functions.numbers import bit_mask
from bounceback.functions.text import is_not_excluded

COHORT_TABLES = (
    "admissions",
    "patients",
    "lookups",
    "diagnosis_events",
    "diagnosis_terms",
    "coding_rules",
)


def _inclusion_criteria(spec: StudySpec) -> dict[str, Column]:
    """Return the inclusion predicates keyed by name, in attrition reporting order."""
    in_period = F.col(ADMIT_KEY).between(
        date_key(spec.first_admission), date_key(spec.last_admission)
    )
    has_full_follow_up = F.col(DISCHARGE_KEY) < date_key(spec.discharged_before)
    return {
        "admit_window": in_period & is_real_date(ADMIT_KEY),
        "discharged": has_full_follow_up & is_real_date(DISCHARGE_KEY),
        "adult": F.col("age") >= spec.adult_age,
        "dimensions": F.expr(
            "has_coverage AND has_admitting_department AND has_discharge_department"
        ),
        "current_patient": F.col("has_patient"),
        "disposition": is_not_excluded(
            "discharge_disposition", spec.excluded_dispositions
        ),
        "service": is_not_excluded("hospital_service", spec.excluded_services),
        "cardiac_diagnosis": F.col("has_cohort_diagnosis"),
    }


def _meets_all_criteria(spec: StudySpec) -> Column:
    return reduce(operator.and_, _inclusion_criteria(spec).values())


def _enrich_admissions(
    warehouse: Warehouse, qualifying_encounters: DataFrame | None = None
) -> DataFrame:
    """Enrich all admissions with the columns needed to evaluate the inclusion criteria."""
    warehouse.open(*COHORT_TABLES)
    qualifying_encounters = (
        cohort_encounters(warehouse)
        if qualifying_encounters is None
        else qualifying_encounters
    )
    qualifying_encounters = qualifying_encounters.withColumn(
        "has_cohort_diagnosis", F.lit(True)
    )
    stays = warehouse.table("admissions").join(qualifying_encounters, ENCOUNTER, "left")
    stays = attributes.with_demographics(
        warehouse, attributes.with_age(warehouse, stays)
    )
    return attributes.with_department_types(
        warehouse, attributes.with_payor(warehouse, stays)
    )


def select_cohort(
    warehouse: Warehouse,
    spec: StudySpec = CARDIAC_STUDY,
    qualifying_encounters: DataFrame | None = None,
) -> DataFrame:
    """Return one row per admission that meets every criterion, with its dates and dimension attributes.

    ``qualifying_encounters`` must have one row per encounter; any extra columns are passed through.
    It defaults to encounters with a final billing diagnosis on the site's cohort code list.
    """
    return with_dates(
        _enrich_admissions(warehouse, qualifying_encounters).where(
            _meets_all_criteria(spec)
        )
    )


def select_cohorts(warehouse: Warehouse, specs: Sequence[StudySpec]) -> DataFrame:
    """Select up to 64 cohorts in one pass, setting bit n of ``cohort_bits`` if a stay qualifies for ``specs[n]``.

    A stay in several cohorts appears once. Predicates common to all studies are still pushed down to the scans.
    """
    predicates = [_meets_all_criteria(spec) for spec in specs]
    stays = _enrich_admissions(warehouse).where(reduce(operator.or_, predicates))
    return with_dates(stays).withColumn("cohort_bits", bit_mask(predicates))


def admit_counts(cohort: DataFrame) -> DataFrame:
    """Return the all-time count of cohort stays per patient."""
    return cohort.groupBy(PATIENT).agg(F.count("*").alias("admits_with_same_diagnosis"))


def attrition(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Count the stays and patients remaining after each criterion, in one pass over the admissions."""
    criteria = _inclusion_criteria(spec)
    steps = list(enumerate(["all", *criteria]))
    failed_steps = (
        F.when(~predicate.eqNullSafe(True), step)
        for step, predicate in enumerate(criteria.values())
    )
    last_passed_steps = _enrich_admissions(warehouse).select(
        PATIENT, F.coalesce(*failed_steps, F.lit(len(criteria))).alias("last_step")
    )
    patients = last_passed_steps.groupBy(PATIENT).agg(
        *(F.expr(f"count_if(last_step >= {n}) AS stays_{n}") for n, _ in steps)
    )
    totals = patients.selectExpr(
        *(f"coalesce(sum(stays_{n}), 0) AS stay_count_{n}" for n, _ in steps),
        *(
            f"count_if(stays_{n} > 0 AND {PATIENT} IS NOT NULL) AS patient_count_{n}"
            for n, _ in steps
        ),
    )
    stack_args = ", ".join(
        f"{n}, '{name}', stay_count_{n}, patient_count_{n}, stay_count_{max(n - 1, 0)} - stay_count_{n}"
        for n, name in steps
    )
    return totals.selectExpr(
        f"stack({len(steps)}, {stack_args}) AS (step_number, criterion, stay_count, patient_count, dropped_count)"
    )
