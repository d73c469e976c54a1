-- uses: countable_stays, cardiac_cohort
SELECT s.encounter_key, s.patient_durable_key, s.admit_date, s.discharge_date,
    (s.encounter_key IN (SELECT encounter_key FROM cardiac_cohort))::INT AS in_cohort
FROM countable_stays s
WHERE EXISTS (
    SELECT 1 FROM cardiac_cohort c
    WHERE c.patient_durable_key = s.patient_durable_key AND c.admit_date - s.admit_date BETWEEN 0 AND 365
)
