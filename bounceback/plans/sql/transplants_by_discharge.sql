-- uses: finished_stays, calendar
SELECT s.encounter_key, (count(*) FILTER (p.code = '32851') > 0)::INT AS lung_transplant,
    (count(*) FILTER (p.code = '33945') > 0)::INT AS heart_transplant
FROM finished_stays s
LEFT JOIN (
    SELECT patient_durable_key, rtrim(procedure_code, ' ') AS code, on_date
    FROM procedure_events JOIN calendar ON date_key = procedure_start_date_key
) p ON p.patient_durable_key = s.patient_durable_key AND p.on_date <= s.discharge_date
GROUP BY s.encounter_key
