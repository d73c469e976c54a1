-- uses: icd_codes, rule_outcomes
SELECT c.icd_code, r.outcome AS comorbidity_group, count(*) AS event_rows,
    count(DISTINCT e.encounter_key) AS encounter_count
FROM diagnosis_events e
JOIN icd_codes c USING (diagnosis_key)
LEFT JOIN rule_outcomes r ON r.rule_set = 'comorbidity' AND r.raw_value = c.icd_code
GROUP BY 1, 2
