-- Each cohort patient's recent visits, summed over their cohort stays; null without any.
-- uses: cardiac_cohort, recent_ed_visits, recent_missed_visits
SELECT c.patient_durable_key, sum(e.visits)::BIGINT AS ed_visits_within_last_6months,
    sum(m.visits)::BIGINT AS outpatient_visit_canceled
FROM cardiac_cohort c
LEFT JOIN recent_ed_visits e USING (encounter_key)
LEFT JOIN recent_missed_visits m USING (encounter_key)
GROUP BY 1
