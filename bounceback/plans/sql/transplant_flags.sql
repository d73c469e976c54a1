SELECT patient_durable_key, bool_or(rtrim(procedure_code, ' ') = '32851')::INT AS lung_transplant,
    bool_or(rtrim(procedure_code, ' ') = '33945')::INT AS heart_transplant
FROM procedure_events
WHERE patient_durable_key IN (SELECT patient_durable_key FROM admissions)
GROUP BY ALL
HAVING lung_transplant + heart_transplant > 0
