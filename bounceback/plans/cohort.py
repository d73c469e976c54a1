"""Cardiac cohort and readmission queries."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.clinical import rates, readmissions, utilization
from bounceback.clinical.cohort import admit_counts, attrition, select_cohort
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import DATES, ENCOUNTER, GAP, LABEL, PATIENT


def _cohort_history(warehouse: Warehouse) -> DataFrame:
    return readmissions.admission_history(warehouse, select_cohort(warehouse))


def cardiac_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the adult cardiac stays in the study period with a complete 30-day follow-up."""
    return select_cohort(Warehouse.at(spark, folder)).select(
        ENCOUNTER, PATIENT, *DATES, "age"
    )


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stays and patients remaining after each cohort criterion."""
    return attrition(Warehouse.at(spark, folder))


def cohort_admit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cohort stays per patient."""
    return admit_counts(select_cohort(Warehouse.at(spark, folder)))


def admission_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stays of any diagnosis that began in the year up to a cohort stay of the same patient."""
    return _cohort_history(Warehouse.at(spark, folder)).select(
        ENCOUNTER, PATIENT, *DATES, "in_cohort"
    )


def backward_readmission_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each stay in the admission history by the days since the patient's previous discharge."""
    warehouse = Warehouse.at(spark, folder)
    labelled = readmissions.with_backward_labels(warehouse, _cohort_history(warehouse))
    return labelled.select(
        ENCOUNTER, PATIENT, LABEL, GAP, "prior_admit_within_one_year"
    )


def forward_readmission_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each stay by the days from its discharge to the patient's next admission."""
    labelled = readmissions.forward_labels(Warehouse.at(spark, folder))
    return labelled.select(ENCOUNTER, PATIENT, "next_encounter_key", GAP, LABEL)


def patient_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cohort patient's number of additional stays, mean length of stay and mean excess length."""
    return utilization.patient_utilization(_cohort_history(Warehouse.at(spark, folder)))


def readmission_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive stays within 30 days of each other into episodes."""
    return readmissions.episodes(Warehouse.at(spark, folder))


def label_definition_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between backward and forward labels, and label leakage from the prior-admission flag."""
    return rates.label_agreement(Warehouse.at(spark, folder))


def readmission_rate_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """The share of cohort stays that are readmissions, per service line."""
    return rates.by_service(Warehouse.at(spark, folder))


def monthly_readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hospital-wide 30-day readmission rate per discharge month."""
    return rates.by_month(Warehouse.at(spark, folder))


def readmission_rate_by_comorbidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cohort's readmission rate with and without each comorbidity."""
    return rates.by_comorbidity(Warehouse.at(spark, folder))


def readmission_rate_by_lace(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cohort's readmission rate per LACE band, the clinical baseline for the models."""
    return rates.by_lace(Warehouse.at(spark, folder))


def time_to_readmission_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the readmission-free fraction of cohort stays on each day after discharge, per LACE band."""
    return rates.readmission_free_curves(Warehouse.at(spark, folder))
