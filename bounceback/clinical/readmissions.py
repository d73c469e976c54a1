"""Readmission labels and episodes, derived from each patient's sequence of stays.

There are two labels. The backward label marks a stay that closely followed another, and is used in
the standard feature table. The forward label marks a discharge that was followed by a readmission,
and is the prediction target for a model used at discharge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.stays import eligible_stays
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import DATES, ENCOUNTER, GAP, LABEL, PATIENT
from bounceback.functions.numbers import flag
from bounceback.operators.ordered import (
    fold_preceding,
    preceding_max,
    last_non_null,
    total,
)

_ADMISSION_ORDER = ("admit_date", ENCOUNTER)
_LENGTH_OF_STAY_COLUMNS = (
    "inpatient_length_of_stay_in_days",
    "expected_inpatient_length_of_stay_in_days",
)


def _load_eligible_stays(
    warehouse: Warehouse, spec: StudySpec, *extra_columns: str
) -> DataFrame:
    return eligible_stays(warehouse.table("admissions"), spec).select(
        ENCOUNTER, PATIENT, *DATES, *extra_columns
    )


def admission_history(
    warehouse: Warehouse,
    cohort: DataFrame,
    spec: StudySpec = CARDIAC_STUDY,
    extra_columns: Sequence[str] = _LENGTH_OF_STAY_COLUMNS,
) -> DataFrame:
    """Return cohort stays and stays of any diagnosis in their lookback windows, with ``in_cohort`` and ``extra_columns``.

    A stay is in some lookback window if and only if it is in that of the patient's next cohort stay, so a
    single reverse pass over each patient's stays avoids a self-join.
    """
    cohort_flags = cohort.select(ENCOUNTER, F.lit(1).alias("in_cohort"))
    stays = (
        _load_eligible_stays(warehouse, spec, *extra_columns)
        .join(cohort_flags, ENCOUNTER, "left")
        .fillna(0, ["in_cohort"])
    )
    with_next_cohort_date = fold_preceding(
        stays,
        [PATIENT],
        ["admit_date", "in_cohort", ENCOUNTER],
        {
            "next_cohort_date": last_non_null(
                F.expr("IF(in_cohort = 1, admit_date, NULL)")
            )
        },
        descending=True,
        hot=warehouse.hot_patients,
    )
    in_lookback = F.datediff("next_cohort_date", "admit_date") <= spec.history_days
    return with_next_cohort_date.where((F.col("in_cohort") == 1) | in_lookback).drop(
        "next_cohort_date"
    )


def with_backward_labels(
    warehouse: Warehouse, history: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Add the gap since the patient's previous stay in ``history``, the backward label and a prior-admission flag.

    The gap is measured from discharge to discharge, and a negative gap counts as a readmission.
    """
    lag_aggs = {"previous_discharge": last_non_null(F.col("discharge_date"))}
    stays = fold_preceding(
        history, [PATIENT], _ADMISSION_ORDER, lag_aggs, hot=warehouse.hot_patients
    )
    gap = F.datediff("discharge_date", "previous_discharge")
    labels = {
        LABEL: flag(gap <= spec.readmission_days),
        GAP: gap,
        "prior_admit_within_one_year": flag(gap.isNotNull()),
    }
    return stays.withColumns(labels).drop("previous_discharge")


def forward_labels(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Return each eligible stay with the next stay's encounter key, the gap in days and the forward label.

    The gap is measured from discharge to the next admission. Overlapping stays have a negative gap and label 0.
    """
    stays = fold_preceding(
        _load_eligible_stays(warehouse, spec),
        [PATIENT],
        _ADMISSION_ORDER,
        {
            "next_encounter_key": last_non_null(F.col(ENCOUNTER)),
            "next_admission": last_non_null(F.col("admit_date")),
        },
        descending=True,
        hot=warehouse.hot_patients,
    )
    gap = F.datediff("next_admission", "discharge_date")
    return stays.withColumns(
        {GAP: gap, LABEL: flag(gap.between(0, spec.readmission_days))}
    ).drop("next_admission")


def episodes(warehouse: Warehouse, spec: StudySpec = CARDIAC_STUDY) -> DataFrame:
    """Sessionize stays into episodes, split where the gap since the latest discharge exceeds the readmission window."""
    hot_keys = warehouse.hot_patients
    running_max = {"latest_discharge": preceding_max(F.col("discharge_date"))}
    stays = fold_preceding(
        _load_eligible_stays(warehouse, spec),
        [PATIENT],
        _ADMISSION_ORDER,
        running_max,
        hot=hot_keys,
    )
    is_same_episode = (
        F.datediff("admit_date", "latest_discharge") <= spec.readmission_days
    )
    stays = stays.withColumn("opens", 1 - flag(is_same_episode))
    stays = fold_preceding(
        stays,
        [PATIENT],
        _ADMISSION_ORDER,
        {"opened": total(F.col("opens"))},
        hot=hot_keys,
    )
    by_episode = stays.groupBy(
        PATIENT, F.expr("coalesce(opened, 0) + opens AS episode")
    ).agg(
        F.expr(f"max(IF(opens = 1, {ENCOUNTER}, NULL)) AS first_encounter_key"),
        F.min("admit_date").alias("start_date"),
        F.max("discharge_date").alias("end_date"),
        F.count("*").alias("stay_count"),
    )
    return by_episode.select(
        "first_encounter_key", PATIENT, "start_date", "end_date", "stay_count"
    )
