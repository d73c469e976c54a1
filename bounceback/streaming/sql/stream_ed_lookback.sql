-- uses: dated_admissions, calendar
SELECT s.encounter_key, count(*) AS ed_visit_count, max(c.on_date) AS last_arrival_date
FROM dated_admissions s
JOIN (SELECT DISTINCT * FROM ed_visits WHERE encounter_key IS NOT NULL) v USING (patient_durable_key)
JOIN calendar c ON c.date_key = v.arrival_date_key
WHERE s.admit_date - c.on_date BETWEEN 1 AND 183
GROUP BY 1
