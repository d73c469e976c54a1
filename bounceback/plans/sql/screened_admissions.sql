-- Every admission with the number of cohort criteria that it passes before failing one.
-- uses: dated_admissions, icd_codes, rule_outcomes
SELECT a.*, ages.age_years AS age,
    CASE
        WHEN (a.admit_date BETWEEN DATE '2016-01-01' AND DATE '2019-12-31') IS NOT TRUE THEN 0
        WHEN (a.discharge_date < DATE '2019-12-16') IS NOT TRUE THEN 1
        WHEN (ages.age_years >= 18) IS NOT TRUE THEN 2
        WHEN (
            a.primary_coverage_key IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'coverage')
            AND a.admitting_department_key IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'department')
            AND a.department_key IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'department')
        ) IS NOT TRUE THEN 3
        WHEN (a.patient_durable_key IN (SELECT durable_key FROM patients WHERE is_current = 1)) IS NOT TRUE THEN 4
        WHEN (
            lower(rtrim(a.discharge_disposition, ' ')) NOT IN ('expired', 'acute', 'against medical advice (ama)')
        ) IS NOT TRUE THEN 5
        WHEN a.service_counts IS NOT TRUE THEN 6
        WHEN (a.encounter_key IN (
            SELECT e.encounter_key
            FROM diagnosis_events e
            JOIN icd_codes c USING (diagnosis_key)
            JOIN rule_outcomes r ON r.rule_set = 'cohort' AND r.raw_value = c.icd_code
            WHERE lower(rtrim(e.diagnosis_type, ' ')) = 'billing diagnosis'
                AND ends_with(lower(rtrim(e.id_type, ' ')), 'finaldiagnosis')
        )) IS NOT TRUE THEN 7
        ELSE 8
    END AS last_step
FROM dated_admissions a
LEFT JOIN lookups ages ON ages.lookup_kind = 'duration' AND ages.lookup_key = a.age_key
