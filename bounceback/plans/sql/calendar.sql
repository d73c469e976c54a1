-- Every date key of the warehouse that spells a calendar day.
SELECT date_key, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS on_date
FROM (
    SELECT inpatient_admission_date_key AS date_key FROM admissions
    UNION SELECT discharge_date_key FROM admissions
    UNION SELECT arrival_date_key FROM ed_visits
    UNION SELECT appointment_date_key FROM outpatient_visits
    UNION SELECT procedure_start_date_key FROM procedure_events
    UNION SELECT date_key FROM flowsheet_values
    UNION SELECT score_date_key FROM acuity_scores
)
WHERE date_key BETWEEN 10000000 AND 99999999 AND on_date IS NOT NULL
