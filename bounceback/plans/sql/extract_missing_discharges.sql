SELECT encounter_key, patient_durable_key, admit_date, discharge_date_key, readmit_within_30days,
    try_strptime(regexp_extract(discharge_date_key::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS date_from_key
FROM stay_extract
WHERE discharge_date IS NULL
