-- uses: rule_outcomes
SELECT *
FROM (
    SELECT rule_set, raw_value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY rule_set) AS row_share
    FROM (
        SELECT 'service' AS rule_set, hospital_service AS raw_value FROM admissions
        UNION ALL SELECT 'source', admission_source FROM admissions
        UNION ALL SELECT 'disposition', discharge_disposition FROM admissions
        UNION ALL SELECT 'smoking', smoking_status FROM patients WHERE is_current = 1
    )
    GROUP BY rule_set, raw_value
)
ANTI JOIN rule_outcomes USING (rule_set, raw_value)
WHERE raw_value IS NOT NULL
