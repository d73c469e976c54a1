-- uses: rule_outcomes
SELECT a.encounter_key, a.patient_durable_key, ages.age_years AS age,
    if(starts_with(p.sex, '*'), 'Unknown', p.sex) AS sex,
    coalesce(r.outcome, 'Unknown') AS smoking_status,
    if(starts_with(p.marital_status, '*'), 'Unknown', p.marital_status) AS marital_status,
    coalesce(lower(rtrim(p.state_or_province_abbreviation, ' ')) = 'ca', false)::INT AS in_california
FROM admissions a
JOIN lookups ages ON ages.lookup_kind = 'duration' AND ages.lookup_key = a.age_key
JOIN patients p ON p.durable_key = a.patient_durable_key
LEFT JOIN rule_outcomes r ON r.rule_set = 'smoking' AND r.raw_value = p.smoking_status
WHERE p.patient_key IN (SELECT max(patient_key) FROM patients WHERE is_current = 1 GROUP BY durable_key)
