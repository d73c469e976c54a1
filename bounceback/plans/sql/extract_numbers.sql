-- One row per finite number in the extract.
SELECT column_name, x
FROM (
    SELECT COLUMNS(* EXCLUDE (
        admit_date, discharge_date, sex, smoking_status, marital_status, patient_class, hospital_service,
        admission_type, admission_source, discharge_disposition, payor_financial_class,
        admitting_department_type, discharge_department_type, lace
    ))::DOUBLE
    FROM stay_extract
)
UNPIVOT (x FOR column_name IN (COLUMNS(*)))
WHERE isfinite(x)
