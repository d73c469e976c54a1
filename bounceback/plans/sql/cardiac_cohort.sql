-- uses: screened_admissions
SELECT encounter_key, patient_durable_key, admit_date, discharge_date, age
FROM screened_admissions
WHERE last_step = 8
