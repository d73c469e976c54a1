-- uses: admission_history
SELECT encounter_key, patient_durable_key, coalesce(gap <= 30, false)::INT AS readmit_within_30days,
    gap::INT AS readmit_in_days, (gap IS NOT NULL)::INT AS prior_admit_within_one_year
FROM (
    SELECT *, discharge_date - lag(discharge_date) OVER in_order AS gap
    FROM admission_history
    WINDOW in_order AS (PARTITION BY patient_durable_key ORDER BY admit_date, encounter_key)
)
