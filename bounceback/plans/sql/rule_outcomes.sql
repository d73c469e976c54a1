-- The outcome of the first matching rule, for every value that some rule set is applied to.
-- uses: icd_codes
SELECT v.rule_set, v.raw_value, arg_min(r.outcome, r.rule_rank) AS outcome
FROM (
    SELECT *, lower(rtrim(raw_value, ' ')) AS folded
    FROM (
        SELECT 'cohort' AS rule_set, icd_code AS raw_value FROM icd_codes
        UNION SELECT 'comorbidity', icd_code FROM icd_codes
        UNION SELECT 'department', entry_name FROM lookups WHERE lookup_kind = 'department'
        UNION SELECT 'smoking', smoking_status FROM patients
        UNION SELECT 'service', hospital_service FROM admissions
        UNION SELECT 'source', admission_source FROM admissions
        UNION SELECT 'disposition', discharge_disposition FROM admissions
    )
) v
JOIN (SELECT *, lower(rtrim(match_text, ' ')) AS folded FROM coding_rules) r USING (rule_set)
WHERE CASE r.match_kind
    WHEN 'exact' THEN v.folded = r.folded
    WHEN 'prefix' THEN starts_with(v.folded, r.folded)
    WHEN 'suffix' THEN ends_with(v.folded, r.folded)
    WHEN 'contains' THEN contains(v.folded, r.folded)
END
GROUP BY v.rule_set, v.raw_value
