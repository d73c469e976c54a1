-- The stays with an emergency visit in the 183 days before them.
-- uses: finished_stays, calendar
SELECT s.encounter_key, s.patient_durable_key, count(v.encounter_key) AS visits
FROM finished_stays s
JOIN ed_visits v USING (patient_durable_key)
JOIN calendar c ON c.date_key = v.arrival_date_key
WHERE s.admit_date - c.on_date BETWEEN 1 AND 183
GROUP BY 1, 2
