-- The comorbidity groups of each diagnosis, by the first rule that each of its codes matches.
-- uses: icd_codes, rule_outcomes
SELECT DISTINCT c.diagnosis_key, r.outcome AS comorbidity_group
FROM icd_codes c
JOIN rule_outcomes r ON r.rule_set = 'comorbidity' AND r.raw_value = c.icd_code
