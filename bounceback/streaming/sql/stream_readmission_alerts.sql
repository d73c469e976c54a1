-- uses: dated_admissions
SELECT i.encounter_key AS index_encounter_key, r.encounter_key AS return_encounter_key, patient_durable_key,
    r.admit_date AS return_date, (r.admit_date - i.discharge_date)::INT AS gap_days
FROM dated_admissions i
JOIN dated_admissions r USING (patient_durable_key)
WHERE i.service_counts AND r.service_counts AND gap_days BETWEEN 0 AND 30
    AND (r.admit_date > i.admit_date OR r.admit_date = i.admit_date AND r.encounter_key > i.encounter_key)
