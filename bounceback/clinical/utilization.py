"""Healthcare utilization features: prior stays, emergency visits and missed appointments.

Each measure is available at two grains. The patient grain aggregates all of the patient's stays,
including later ones. The stay grain is point-in-time and uses only data known as of that stay.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.spec import CARDIAC_STUDY, StudySpec
from bounceback.clinical.stays import eligible_stays
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ENCOUNTER, PATIENT
from bounceback.functions.dates import date_key, key_to_date
from bounceback.functions.numbers import flag, mean_to_one_decimal
from bounceback.functions.text import is_any
from bounceback.operators.timeline import (
    DAY,
    daily_totals,
    lookback_window,
    to_timeline_entries,
    cumulative_window,
)

ED_VISITS = "ed_visits_within_last_6months"
MISSED_VISITS = "outpatient_visit_canceled"
PRIOR_YEAR_COLUMNS = (
    "prior_admit_within_one_year",
    "total_admits_within_last_year",
    "avg_los",
    "expected_minus_actual_los",
)

# Appointment statuses that mean the patient was not seen.
MISSED_STATUSES = ("Canceled", "No Show", "Left without seen")


def _length_of_stay_measures() -> dict[str, Column]:
    """Return the additive per-stay measures for the length-of-stay means. Durations are integer tenths of a day."""
    actual = F.expr("10L * inpatient_length_of_stay_in_days")
    excess = actual - F.expr("bigint(10 * expected_inpatient_length_of_stay_in_days)")
    return {
        "stays": F.lit(1),
        "length_tenths": actual,
        "lengths": flag(actual.isNotNull()),
        "excess_tenths": excess,
        "excesses": flag(excess.isNotNull()),
    }


def _length_of_stay_means() -> list[Column]:
    """Return the mean and mean excess length of stay.

    ``expected_minus_actual_los`` holds actual minus expected; its name is fixed by the table schema.
    """
    return [
        mean_to_one_decimal("length_tenths", "lengths").alias("avg_los"),
        mean_to_one_decimal("excess_tenths", "excesses").alias(
            "expected_minus_actual_los"
        ),
    ]


def patient_utilization(history: DataFrame) -> DataFrame:
    """Return each patient's stay count in ``history`` minus one, and mean and mean excess length of stay."""
    totals = history.groupBy(PATIENT).agg(
        *(
            F.sum(value).alias(name)
            for name, value in _length_of_stay_measures().items()
        )
    )
    return totals.select(
        PATIENT,
        F.expr("stays - 1 AS total_admits_within_last_year"),
        *_length_of_stay_means(),
    )


def with_prior_year(
    warehouse: Warehouse, stays: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Add ``PRIOR_YEAR_COLUMNS`` to eligible stays, computed from admissions before each stay's admission date."""
    measures = _length_of_stay_measures()
    admissions = to_timeline_entries(
        eligible_stays(warehouse.table("admissions"), spec),
        PATIENT,
        F.col("admit_date"),
        **measures,
    )
    history_window = lookback_window(PATIENT, spec.history_days)
    totals = daily_totals(PATIENT, admissions).withColumns(
        {name: F.sum(name).over(history_window) for name in measures}
    )
    by_day = totals.select(
        PATIENT,
        F.col(DAY).alias("admit_date"),
        flag(F.col("stays") > 0).alias("prior_admit_within_one_year"),
        F.expr("coalesce(stays, 0) AS total_admits_within_last_year"),
        *_length_of_stay_means(),
    )
    return warehouse.join_by_patient(stays, by_day, "admit_date")


def with_cumulative_admits(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Add the running count of the patient's admissions in ``stays`` as of each discharge date."""
    admissions = to_timeline_entries(
        stays, PATIENT, F.col("admit_date"), admissions=F.lit(1)
    )
    discharges = to_timeline_entries(
        stays,
        PATIENT,
        F.col("discharge_date"),
        admissions=F.lit(0),
        discharges=F.lit(1),
    )
    daily = daily_totals(PATIENT, admissions, discharges)
    running_totals = daily.withColumn(
        "admits_with_same_diagnosis",
        F.sum("admissions").over(cumulative_window(PATIENT)),
    )
    by_day = (
        running_totals.where("discharges > 0")
        .drop("admissions", "discharges")
        .withColumnRenamed(DAY, "discharge_date")
    )
    return warehouse.join_by_patient(stays, by_day, "discharge_date")


def prune_visits_to_lookback(warehouse: Warehouse, *specs: StudySpec) -> Warehouse:
    """Return the warehouse with visits filtered to the studies' combined lookback range, to enable data skipping."""

    def in_lookback_range(column: str, lookback_attr: str) -> Column:
        earliest = min(
            spec.first_admission - timedelta(days=getattr(spec, lookback_attr))
            for spec in specs
        )
        return F.col(column).between(
            date_key(earliest), date_key(max(spec.last_admission for spec in specs))
        )

    return warehouse.filtered(
        ed_visits=in_lookback_range("arrival_date_key", "ed_lookback_days"),
        outpatient_visits=in_lookback_range(
            "appointment_date_key", "missed_visit_lookback_days"
        ),
    )


def ed_arrivals(warehouse: Warehouse) -> DataFrame:
    """Return emergency visits as patient timeline entries."""
    measures = {ED_VISITS: flag(F.col(ENCOUNTER).isNotNull())}
    return to_timeline_entries(
        warehouse.table("ed_visits"),
        PATIENT,
        key_to_date("arrival_date_key"),
        **measures,
    )


def missed_appointments(warehouse: Warehouse) -> DataFrame:
    """Return missed appointments as patient timeline entries."""
    missed = warehouse.table("outpatient_visits").where(
        is_any("appointment_status", MISSED_STATUSES)
    )
    measures = {MISSED_VISITS: F.coalesce("visit_count", F.lit(0))}
    return to_timeline_entries(
        missed, PATIENT, key_to_date("appointment_date_key"), **measures
    )


def _aggregate_lookbacks(
    stays: DataFrame, events: list[DataFrame], lookbacks: dict[str, int]
) -> DataFrame:
    """Return the stay count and each measure's sum over its lookback window, per patient and admission date."""
    daily = daily_totals(
        PATIENT,
        to_timeline_entries(stays, PATIENT, F.col("admit_date"), stays=F.lit(1)),
        *events,
    )
    rolling_sums = {
        name: F.sum(name).over(lookback_window(PATIENT, days))
        for name, days in lookbacks.items()
    }
    return (
        daily.withColumns(rolling_sums)
        .where("stays > 0")
        .withColumnRenamed(DAY, "admit_date")
    )


def _sum_lookbacks_per_patient(
    stays: DataFrame, events: DataFrame, measure: str, lookback_days: int
) -> DataFrame:
    by_day = _aggregate_lookbacks(stays, [events], {measure: lookback_days}).where(
        F.col(measure).isNotNull()
    )
    return by_day.groupBy(PATIENT).agg(
        F.sum(F.col("stays") * F.col(measure)).alias(measure)
    )


def ed_visit_counts(
    warehouse: Warehouse, stays: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Count emergency visits per patient, omitting patients with none.

    A visit counts once for every stay whose lookback window contains it.
    """
    return _sum_lookbacks_per_patient(
        stays, ed_arrivals(warehouse), ED_VISITS, spec.ed_lookback_days
    )


def missed_visit_counts(
    warehouse: Warehouse, stays: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Count missed appointments per patient, omitting patients with none.

    An appointment counts once for every stay whose lookback window contains it.
    """
    return _sum_lookbacks_per_patient(
        stays,
        missed_appointments(warehouse),
        MISSED_VISITS,
        spec.missed_visit_lookback_days,
    )


def with_recent_visits(
    warehouse: Warehouse, stays: DataFrame, spec: StudySpec = CARDIAC_STUDY
) -> DataFrame:
    """Add counts of the emergency visits and missed appointments in each stay's lookback windows."""
    lookbacks = {
        ED_VISITS: spec.ed_lookback_days,
        MISSED_VISITS: spec.missed_visit_lookback_days,
    }
    by_day = _aggregate_lookbacks(
        stays, [ed_arrivals(warehouse), missed_appointments(warehouse)], lookbacks
    )
    by_day = by_day.drop("stays").dropna(how="all", subset=list(lookbacks))
    return warehouse.join_by_patient(stays, by_day, "admit_date").fillna(
        0, list(lookbacks)
    )
