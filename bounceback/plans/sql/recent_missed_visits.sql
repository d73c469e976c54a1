-- The stays with a missed appointment in the 365 days before them.
-- uses: finished_stays, calendar
SELECT s.encounter_key, s.patient_durable_key, coalesce(sum(v.visit_count), 0)::BIGINT AS visits
FROM finished_stays s
JOIN outpatient_visits v USING (patient_durable_key)
JOIN calendar c ON c.date_key = v.appointment_date_key
WHERE s.admit_date - c.on_date BETWEEN 1 AND 365
    AND lower(rtrim(v.appointment_status, ' ')) IN ('canceled', 'no show', 'left without seen')
GROUP BY 1, 2
