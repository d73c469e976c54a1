-- uses: countable_stays
SELECT *, coalesce(readmit_in_days BETWEEN 0 AND 30, false)::INT AS readmit_within_30days
FROM (
    SELECT encounter_key, patient_durable_key, lead(encounter_key) OVER in_order AS next_encounter_key,
        (lead(admit_date) OVER in_order - discharge_date)::INT AS readmit_in_days
    FROM countable_stays
    WINDOW in_order AS (PARTITION BY patient_durable_key ORDER BY admit_date, encounter_key)
)
