"""The feature table schema and each column's role in modelling.

The table built from the warehouse and the extracts delivered by other hospitals share this schema.
They differ only in the two date columns, which extracts store as strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ENCOUNTER = "encounter_key"
PATIENT = "patient_durable_key"
ADMIT_KEY = "inpatient_admission_date_key"
DISCHARGE_KEY = "discharge_date_key"
LABEL = "readmit_within_30days"
GAP = "readmit_in_days"

TARGETS = (LABEL, GAP)
DATES = ("admit_date", "discharge_date")
IDENTIFIERS = (
    ENCOUNTER,
    PATIENT,
    ADMIT_KEY,
    "admit_date",
    DISCHARGE_KEY,
    "discharge_date",
)

# Nursing workload scores.
SCORES = (
    "total_score",
    "medication_score",
    "assessment_score",
    "risk_score",
    "order_score",
    "line_drain_airway_score",
    "activities_of_daily_living_score",
)

# Elixhauser comorbidity groups that have a flag column. Names match the coding rules.
COMORBIDITIES = (
    "chf",
    "cardiac_arhythmias",
    "valvular_disease",
    "pcd",
    "pvd",
    "hyper_uncomp",
    "hypertension",
    "paralysis",
    "cpd",
    "o_neuro_d",
    "diabetes_uncomp",
    "diabetes_comp",
    "hypothyroidism",
    "renal_failure",
    "liver_disease",
    "peptic_ulcer_de_bleed",
    "aids_hiv",
    "metastatic_cancer",
    "solid_tumour_wm",
    "rheumatoid_acd",
    "coagulopathy",
    "obesity",
    "weight_loss",
    "fluid_elect_d",
    "blood_loss_anaemia",
    "deficiency_anaemia",
    "alcohol_abuse",
    "drug_abuse",
    "psychoses",
    "depression",
)
ALL_COMORBIDITIES = (*COMORBIDITIES, "lymphoma")

FEATURE_TABLE = {
    LABEL: "int",
    GAP: "int",
    "prior_admit_within_one_year": "int",
    "total_admits_within_last_year": "bigint",
    "avg_los": "double",
    "expected_minus_actual_los": "double",
    "ed_visits_within_last_6months": "bigint",
    ENCOUNTER: "bigint",
    PATIENT: "bigint",
    ADMIT_KEY: "bigint",
    "admit_date": "date",
    DISCHARGE_KEY: "bigint",
    "discharge_date": "date",
    "age": "int",
    "sex": "string",
    "smoking_status": "string",
    "marital_status": "string",
    "in_california": "int",
    "patient_class": "string",
    "hospital_service": "string",
    "admission_type": "string",
    "admission_source": "string",
    "discharge_disposition": "string",
    "payor_financial_class": "string",
    "admitting_department_type": "string",
    "discharge_department_type": "string",
    "admits_with_same_diagnosis": "bigint",
    "outpatient_visit_canceled": "bigint",
    "lung_transplant": "int",
    "heart_transplant": "int",
    "vad": "int",
    "hosp_problem_cnt": "bigint",
    "lace": "string",
    **dict.fromkeys(SCORES, "double"),
    **dict.fromkeys(COMORBIDITIES, "int"),
}
POINT_IN_TIME_TABLE = {**FEATURE_TABLE, "lymphoma": "int"}
EXTRACT = {**FEATURE_TABLE, **dict.fromkeys(DATES, "string")}

FEATURES = tuple(name for name in FEATURE_TABLE if name not in TARGETS + IDENTIFIERS)
CATEGORIES = tuple(name for name in FEATURES if FEATURE_TABLE[name] == "string")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORIES)


def numeric_features(df: DataFrame) -> tuple[str, ...]:
    """Return the numeric feature names, including ``lymphoma`` for the point-in-time schema."""
    return (
        (*NUMERIC_FEATURES, "lymphoma")
        if "lymphoma" in df.columns
        else NUMERIC_FEATURES
    )


def pack_features(df: DataFrame, flags: Sequence[str] = COMORBIDITIES) -> DataFrame:
    """Pack a feature table's categorical columns into one array column and its flags into another."""
    array_exprs = {
        CATEGORIES[0]: f"array({', '.join(CATEGORIES)}) AS categories",
        flags[0]: f"array({', '.join(flags)}) AS comorbidities",
    }
    dropped_columns = {*CATEGORIES[1:], *flags[1:]}
    return df.selectExpr(
        *(
            array_exprs.get(name, name)
            for name in df.columns
            if name not in dropped_columns
        )
    )
