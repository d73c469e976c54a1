-- uses: rule_outcomes
SELECT d.lookup_key AS department_key,
    coalesce(r.outcome, if(starts_with(d.specialty, '*'), 'Unspecified', d.specialty)) AS department_type
FROM lookups d
LEFT JOIN rule_outcomes r ON r.rule_set = 'department' AND r.raw_value = d.entry_name
WHERE d.lookup_kind = 'department'
