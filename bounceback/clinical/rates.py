"""Readmission rates by service, month, comorbidity and risk band, and agreement between the two labels."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.clinical import charting, diagnoses, readmissions
from bounceback.clinical.cohort import select_cohort
from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import COMORBIDITIES, ENCOUNTER, GAP, LABEL, PATIENT
from bounceback.operators.frames import unpivot_array, fill_missing_groups
from bounceback.sources.storage import staged


def _readmission_aggregates() -> list[Column]:
    return [F.sum(LABEL).alias("readmit_count"), F.avg(LABEL).alias("readmit_rate")]


def _with_forward_label(
    warehouse: Warehouse, stays: DataFrame, spec: StudySpec
) -> DataFrame:
    return stays.join(
        readmissions.forward_labels(warehouse, spec).select(ENCOUNTER, LABEL), ENCOUNTER
    )


def _cohort_with_backward_labels(
    warehouse: Warehouse, spec: StudySpec, *extra_columns: str
) -> DataFrame:
    history = readmissions.admission_history(
        warehouse, select_cohort(warehouse, spec), spec, extra_columns
    )
    return readmissions.with_backward_labels(warehouse, history, spec).where(
        "in_cohort = 1"
    )


def by_service(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return the cohort's stay count, patient count and backward-label readmission rate per service line."""
    stays = _cohort_with_backward_labels(warehouse, spec, "hospital_service")
    stays = warehouse.rules.recode(
        stays, "hospital_service", "service", F.col("hospital_service")
    )
    return stays.groupBy("hospital_service").agg(
        F.count("*").alias("stay_count"),
        F.count_distinct(PATIENT).alias("patient_count"),
        *_readmission_aggregates(),
    )


def by_month(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return the hospital-wide readmission rate per discharge month, for stays with complete follow-up."""
    stays = readmissions.forward_labels(warehouse, spec).where(
        F.col("discharge_date") < spec.discharged_before
    )
    return stays.groupBy(
        F.trunc("discharge_date", "month").alias("discharge_month")
    ).agg(
        F.count("*").alias("stay_count"),
        *_readmission_aggregates(),
        F.expr(f"avg({GAP}) FILTER (WHERE {LABEL} = 1) AS mean_days_to_readmit"),
    )


def by_comorbidity(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return the cohort's readmission rate with and without each comorbidity, and the risk ratio."""
    diagnosis_features = diagnoses.cohort_encounter_features(
        warehouse, diagnoses.first_match_comorbidity_groups(warehouse)
    )
    stays = _with_forward_label(
        warehouse, select_cohort(warehouse, spec, diagnosis_features), spec
    )
    flags = unpivot_array(
        diagnoses.with_flags(stays, COMORBIDITIES), F.array(*COMORBIDITIES), LABEL
    )
    rates = flags.groupBy("position").agg(
        F.expr("sum(value) AS stay_count"),
        F.expr(f"sum(value * {LABEL}) AS readmit_count"),
        F.expr(f"avg({LABEL}) FILTER (WHERE value = 1) AS rate_with"),
        F.expr(f"avg({LABEL}) FILTER (WHERE value = 0) AS rate_without"),
    )
    groups = enumerate(COMORBIDITIES)
    rates = fill_missing_groups(
        rates,
        groups,
        "position int, comorbidity_group string",
        ["stay_count", "readmit_count"],
    )
    return rates.withColumn(
        "risk_ratio", F.try_divide("rate_with", "rate_without")
    ).drop("position")


def by_lace(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return the cohort's readmission rate and mean LACE score, grouped by the last charted LACE band."""
    cohort = staged(
        select_cohort(warehouse, spec).select(
            ENCOUNTER, "admit_date", "discharge_date"
        ),
        "cohort",
    )
    stays = _with_forward_label(warehouse, cohort, spec).join(
        charting.lace_bands(warehouse, cohort), ENCOUNTER, "left"
    )
    return stays.groupBy(charting.lace_or_unknown().alias("lace")).agg(
        F.count("*").alias("stay_count"),
        *_readmission_aggregates(),
        F.avg("lace_score").alias("mean_lace_score"),
    )


def readmission_free_curves(
    warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Return the cohort's Kaplan-Meier readmission-free survival per LACE band and day after discharge.

    Stays with no readmission by the as-of date are censored on that date. Stays that overlap the next are excluded.
    Stays are pre-aggregated by day, so each window partition has one row per day.
    """
    cohort = staged(
        select_cohort(warehouse, spec).select(
            ENCOUNTER, "admit_date", "discharge_date"
        ),
        "cohort",
    )
    stays = cohort.join(
        readmissions.forward_labels(warehouse, spec).select(ENCOUNTER, GAP), ENCOUNTER
    )
    stays = stays.where(f"coalesce({GAP}, 0) >= 0").join(
        charting.lace_bands(warehouse, cohort), ENCOUNTER, "left"
    )
    follow_up_days = F.least(GAP, F.datediff(F.lit(spec.as_of), "discharge_date"))
    is_readmitted = F.col(GAP).eqNullSafe(follow_up_days)
    daily_counts = stays.groupBy(
        charting.lace_or_unknown().alias("lace"), follow_up_days.alias("day_number")
    ).agg(
        F.count_if(is_readmitted).alias("readmit_count"),
        F.count_if(~is_readmitted).alias("censored_count"),
    )
    band_window = Window.partitionBy("lace")
    at_risk = F.expr("sum(readmit_count + censored_count)").over(
        band_window.orderBy(F.desc("day_number"))
    )
    risk_table = daily_counts.select(
        "lace",
        "day_number",
        at_risk.alias("at_risk_count"),
        "readmit_count",
        "censored_count",
    )
    survival = F.product(F.expr("1 - readmit_count / at_risk_count")).over(
        band_window.orderBy("day_number")
    )
    return risk_table.withColumn("readmission_free_share", survival)


def label_agreement(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Cross-tabulate cohort stays by backward label, prior-admission flag and forward label."""
    stays = _cohort_with_backward_labels(warehouse, spec).withColumnRenamed(
        LABEL, "backward_label"
    )
    cells = list(enumerate(product((0, 1), repeat=3)))
    counts = (
        _with_forward_label(warehouse, stays, spec)
        .selectExpr(
            f"4 * backward_label + 2 * prior_admit_within_one_year + {LABEL} AS cell"
        )
        .selectExpr(
            "count(*) AS stays",
            *(f"count_if(cell = {n}) AS cell_{n}" for n, _ in cells),
        )
    )
    stack_args = ", ".join(
        f"{backward}, {prior}, {forward}, cell_{n}, try_divide(cell_{n}, stays)"
        for n, (backward, prior, forward) in cells
    )
    return counts.selectExpr(
        f"stack({len(cells)}, {stack_args})"
        " AS (backward_label, prior_admit_within_one_year, forward_label, stay_count, stay_share)"
    )
