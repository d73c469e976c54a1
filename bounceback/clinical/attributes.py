"""Enrich stays with patient and admission attributes, recoded to the analysis categories.

Dimensions are recoded before they are joined, so each rule runs once per dimension row. Every
``with_*`` step is a left join that adds a ``has_*`` indicator: true if the dimension row exists,
null otherwise. Filtering on an indicator lets the optimizer rewrite that step as an inner join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import PATIENT
from bounceback.functions.numbers import flag
from bounceback.functions.text import normalize_text, is_any, replace_placeholder


def with_age(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Add ``age`` in whole years and the ``has_age`` indicator."""
    ages = warehouse.lookup("duration", "age_key").selectExpr(
        "age_key", "age_years AS age", "true AS has_age"
    )
    return stays.join(ages, "age_key", "left")


def current_patients(warehouse: Warehouse) -> DataFrame:
    """Return cleaned demographics from each patient's latest record marked as current."""
    demographics = F.struct(
        "sex", "smoking_status", "marital_status", "state_or_province_abbreviation"
    )
    latest_records = (
        warehouse.table("patients")
        .where("is_current = 1")
        .groupBy(F.col("durable_key").alias(PATIENT))
        .agg(F.max_by(demographics, "patient_key").alias("details"))
        .select(PATIENT, "details.*")
    )
    return warehouse.rules.recode(
        latest_records, "smoking_status", "smoking", F.lit("Unknown")
    ).select(
        PATIENT,
        replace_placeholder("sex").alias("sex"),
        "smoking_status",
        replace_placeholder("marital_status").alias("marital_status"),
        flag(is_any("state_or_province_abbreviation", ["CA"])).alias("in_california"),
    )


def with_demographics(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Add the ``current_patients`` columns and the ``has_patient`` indicator."""
    return warehouse.join_by_patient(
        stays, current_patients(warehouse).withColumn("has_patient", F.lit(True))
    )


def _payor_class(column: str) -> Column:
    """Map a payor to its financial class, treating a pending application as the class applied for."""
    normalized_name = normalize_text(column)
    return (
        F.when(normalized_name.startswith("*"), "OTHER")
        .when(
            normalized_name.startswith("pending"),
            F.regexp_replace(column, "(?i)pending ", ""),
        )
        .when(normalized_name == "blue cross", "Commercial")
        .otherwise(F.upper(column))
    )


def with_payor(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Add ``payor_financial_class`` and the ``has_coverage`` indicator."""
    payors = warehouse.lookup("coverage", "primary_coverage_key").select(
        "primary_coverage_key",
        _payor_class("entry_name").alias("payor_financial_class"),
        F.lit(True).alias("has_coverage"),
    )
    return stays.join(payors, "primary_coverage_key", "left")


def department_types(warehouse: Warehouse) -> DataFrame:
    """Map each department's abbreviation to a type using the coding rules, falling back to its specialty."""
    departments = warehouse.lookup("department", "department_key")
    specialty = replace_placeholder("specialty", "Unspecified")
    recoded = warehouse.rules.recode(departments, "entry_name", "department", specialty)
    return recoded.selectExpr("department_key", "entry_name AS department_type")


def with_department_types(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Add the admitting and discharge department types, with a ``has_*`` indicator for each."""
    type_lookup = department_types(warehouse).withColumn("found", F.lit(True))
    for key, role in (
        ("admitting_department_key", "admitting"),
        ("department_key", "discharge"),
    ):
        stays = stays.join(
            type_lookup.toDF(key, f"{role}_department_type", f"has_{role}_department"),
            key,
            "left",
        )
    return stays


def recode_categories(warehouse: Warehouse, stays: DataFrame) -> DataFrame:
    """Recode raw patient class, service, admission type, source and disposition values to their categories."""
    rules = warehouse.rules
    stays = rules.recode(
        stays, "hospital_service", "service", F.col("hospital_service")
    )
    stays = rules.recode(stays, "admission_source", "source", F.lit("Other"))
    stays = rules.recode(
        stays, "discharge_disposition", "disposition", F.col("discharge_disposition")
    )
    return stays.withColumns(
        {
            name: replace_placeholder(name)
            for name in ("patient_class", "admission_type")
        }
    )
