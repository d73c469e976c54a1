"""Expected schemas for all input tables, and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bounceback.columns import (
    ADMIT_KEY,
    DISCHARGE_KEY,
    ENCOUNTER,
    EXTRACT,
    PATIENT,
    SCORES,
)

WAREHOUSE_TABLES = {
    "admissions": {
        ENCOUNTER: "bigint",
        PATIENT: "bigint",
        ADMIT_KEY: "bigint",
        DISCHARGE_KEY: "bigint",
        "age_key": "bigint",
        "primary_coverage_key": "bigint",
        "admitting_department_key": "bigint",
        "department_key": "bigint",
        "patient_class": "string",
        "hospital_service": "string",
        "admission_type": "string",
        "admission_source": "string",
        "discharge_disposition": "string",
        "inpatient_length_of_stay_in_days": "int",
        "expected_inpatient_length_of_stay_in_days": "decimal(9,1)",
    },
    "patients": {
        "patient_key": "bigint",
        "durable_key": "bigint",
        "is_current": "int",
        "sex": "string",
        "smoking_status": "string",
        "marital_status": "string",
        "state_or_province_abbreviation": "string",
    },
    "diagnosis_events": {
        ENCOUNTER: "bigint",
        PATIENT: "bigint",
        "diagnosis_key": "bigint",
        "diagnosis_type": "string",
        "id_type": "string",
        "event_count": "int",
    },
    "ed_visits": {ENCOUNTER: "bigint", PATIENT: "bigint", "arrival_date_key": "bigint"},
    "outpatient_visits": {
        PATIENT: "bigint",
        "appointment_date_key": "bigint",
        "appointment_status": "string",
        "visit_count": "int",
    },
    "procedure_events": {
        ENCOUNTER: "bigint",
        PATIENT: "bigint",
        "procedure_key": "bigint",
        "procedure_code": "string",
        "procedure_start_date_key": "bigint",
    },
    "flowsheet_values": {
        ENCOUNTER: "bigint",
        "flowsheet_row_key": "bigint",
        "flowsheet_template_key": "bigint",
        "date_key": "bigint",
        "charted_value": "string",
    },
    "acuity_scores": {
        ENCOUNTER: "bigint",
        "score_date_key": "bigint",
        "score_instant": "timestamp_ntz",
        **dict.fromkeys(SCORES, "double"),
    },
    "diagnosis_terms": {
        "diagnosis_key": "bigint",
        "code_system": "string",
        "code_value": "string",
    },
    "lookups": {
        "lookup_key": "bigint",
        "lookup_kind": "string",
        "entry_name": "string",
        "specialty": "string",
        "age_years": "int",
    },
    "coding_rules": {
        "rule_rank": "bigint",
        "rule_set": "string",
        "match_kind": "string",
        "match_text": "string",
        "outcome": "string",
    },
}
TABLES = {**WAREHOUSE_TABLES, "stay_extract": EXTRACT}

# In a database, each lookup kind is stored in a separate dimension table.
DIMENSION_KINDS = {
    "departments": "department",
    "coverages": "coverage",
    "durations": "duration",
    "procedures": "procedure",
    "flowsheet_rows": "flowsheet_row",
    "flowsheet_templates": "flowsheet_template",
}
_DIMENSION_SCHEMA = {"lookup_key": "bigint", "entry_name": "string"}
CATALOG_TABLES = {
    **{name: schema for name, schema in WAREHOUSE_TABLES.items() if name != "lookups"},
    **dict.fromkeys(DIMENSION_KINDS, _DIMENSION_SCHEMA),
    "departments": _DIMENSION_SCHEMA | {"specialty": "string"},
    "durations": _DIMENSION_SCHEMA | {"age_years": "int"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Mapping[str, str], source: str) -> DataFrame:
    """Select the expected columns in schema order, or raise ``SchemaError`` listing every mismatch.

    Passing the schema to the Parquet reader is not enough, because it fills missing columns with nulls.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
    return df if list(actual_types) == list(schema) else df.selectExpr(*schema)
