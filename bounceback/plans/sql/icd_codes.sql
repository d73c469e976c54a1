SELECT DISTINCT diagnosis_key, lower(rtrim(code_value, ' ')) AS icd_code
FROM diagnosis_terms
WHERE lower(rtrim(code_system, ' ')) = 'icd-10-cm' AND code_value IS NOT NULL
