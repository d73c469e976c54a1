-- uses: diagnosis_groups
SELECT encounter_key, comorbidity_group, count(*) AS event_rows
FROM diagnosis_events
JOIN diagnosis_groups USING (diagnosis_key)
WHERE encounter_key IS NOT NULL
GROUP BY ALL
