-- uses: finished_stays, recent_ed_visits, recent_missed_visits
SELECT encounter_key, coalesce(e.visits, 0) AS ed_visits_within_last_6months,
    coalesce(m.visits, 0) AS outpatient_visit_canceled
FROM finished_stays
LEFT JOIN recent_ed_visits e USING (encounter_key)
LEFT JOIN recent_missed_visits m USING (encounter_key)
