"""Individual feature groups, computed for all hospital stays rather than only the study cohort."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.clinical import attributes, charting, diagnoses, procedures, utilization
from bounceback.clinical.stays import eligible_stays, finished_stays
from bounceback.clinical.warehouse import Warehouse
from bounceback.columns import ALL_COMORBIDITIES, COMORBIDITIES, ENCOUNTER, PATIENT


def _load_admissions(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.at(spark, folder)
    return warehouse, warehouse.table("admissions")


def _load_finished_stays(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, DataFrame]:
    warehouse, admissions_df = _load_admissions(spark, folder)
    return warehouse, finished_stays(admissions_df)


def stay_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient's age at each stay and their current, cleaned demographics."""
    warehouse, admissions_df = _load_admissions(spark, folder)
    demographics_df = attributes.with_demographics(
        warehouse, attributes.with_age(warehouse, admissions_df)
    )
    return demographics_df.where("has_age AND has_patient").select(
        ENCOUNTER,
        PATIENT,
        "age",
        "sex",
        "smoking_status",
        "marital_status",
        "in_california",
    )


def stay_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stay's recoded patient class, service line, admission type and source, disposition and payor."""
    warehouse, admissions_df = _load_admissions(spark, folder)
    with_coverage_df = attributes.with_payor(warehouse, admissions_df).where(
        "has_coverage"
    )
    return attributes.recode_categories(warehouse, with_coverage_df).select(
        ENCOUNTER,
        "patient_class",
        "hospital_service",
        "admission_type",
        "admission_source",
        "discharge_disposition",
        "payor_financial_class",
    )


def stay_department_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the admitting and discharging department types for each stay."""
    department_types_df = attributes.with_department_types(
        *_load_admissions(spark, folder)
    )
    return department_types_df.where(
        "has_admitting_department AND has_discharge_department"
    ).select(ENCOUNTER, "admitting_department_type", "discharge_department_type")


def ed_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count emergency visits in the six months before each stay, summed per patient."""
    return utilization.ed_visit_counts(*_load_finished_stays(spark, folder))


def missed_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missed appointments in the year before each stay, summed per patient."""
    return utilization.missed_visit_counts(*_load_finished_stays(spark, folder))


def stay_lookback_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count emergency visits and missed appointments in each stay's lookback windows."""
    stays_df = utilization.with_recent_visits(*_load_finished_stays(spark, folder))
    return stays_df.select(ENCOUNTER, utilization.ED_VISITS, utilization.MISSED_VISITS)


def prior_year_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient's stay count and mean lengths of stay for the year before each stay."""
    warehouse, admissions_df = _load_admissions(spark, folder)
    stays_df = utilization.with_prior_year(warehouse, eligible_stays(admissions_df))
    return stays_df.select(ENCOUNTER, *utilization.PRIOR_YEAR_COLUMNS)


def transplant_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return admitted patients who have had a lung or heart transplant at any time."""
    warehouse, admissions_df = _load_admissions(spark, folder)
    admitted_patients_df = admissions_df.select(PATIENT).distinct()
    return procedures.transplant_recipients(warehouse).join(
        admitted_patients_df, PATIENT
    )


def transplants_by_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the patient's transplant flags as of each stay's discharge."""
    return procedures.with_transplants_to_date(
        *_load_finished_stays(spark, folder)
    ).select(ENCOUNTER, *procedures.TRANSPLANT_CODES)


def assist_device_stays(spark: SparkSession, folder: str) -> DataFrame:
    """The stays with a ventricular assist device procedure."""
    return procedures.assist_device_stays(*_load_finished_stays(spark, folder))


def hospital_problem_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hospital problems recorded per stay, omitting stays with none."""
    return diagnoses.hospital_problem_counts(*_load_admissions(spark, folder))


def latest_lace_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest LACE score charted during each stay, with its risk band."""
    return charting.lace_bands(*_load_finished_stays(spark, folder))


def latest_acuity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven workload scores from each stay's latest acuity assessment."""
    return charting.latest_acuity(*_load_finished_stays(spark, folder))


def line_drain_airway_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the central lines, catheters, feeding tubes and airways charted during each stay."""
    return charting.device_flags(*_load_finished_stays(spark, folder))


def comorbidity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return 30 comorbidity flags per stay, mapping each code to its first matching group only."""
    warehouse, admissions_df = _load_admissions(spark, folder)
    return diagnoses.comorbidity_flags(
        warehouse,
        admissions_df,
        diagnoses.first_match_comorbidity_groups(warehouse),
        COMORBIDITIES,
    )


def comorbidity_flags_all_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return 31 comorbidity flags per stay, including subcodes and mapping each code to every matching group."""
    warehouse, admissions_df = _load_admissions(spark, folder)
    return diagnoses.comorbidity_flags(
        warehouse,
        admissions_df,
        diagnoses.all_comorbidity_groups(warehouse),
        ALL_COMORBIDITIES,
    )
