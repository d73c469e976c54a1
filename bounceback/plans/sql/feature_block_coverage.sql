-- uses: cardiac_cohort, cohort_patient_visits, transplant_flags, assist_device_stays, hospital_problem_counts
-- uses: latest_lace_bands, latest_acuity_scores
SELECT *, covered_stays / nullif((SELECT count(*) FROM cardiac_cohort), 0) AS covered_share
FROM (
    SELECT 'ed_visit_counts', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN cohort_patient_visits USING (patient_durable_key)
    WHERE ed_visits_within_last_6months IS NOT NULL
    UNION ALL
    SELECT 'missed_visit_counts', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN cohort_patient_visits USING (patient_durable_key)
    WHERE outpatient_visit_canceled IS NOT NULL
    UNION ALL
    SELECT 'transplant_flags', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN transplant_flags USING (patient_durable_key)
    UNION ALL
    SELECT 'assist_device_stays', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN assist_device_stays USING (encounter_key)
    UNION ALL
    SELECT 'hospital_problem_counts', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN hospital_problem_counts USING (encounter_key)
    UNION ALL
    SELECT 'latest_lace_bands', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN latest_lace_bands USING (encounter_key)
    UNION ALL
    SELECT 'latest_acuity_scores', count(*), count(DISTINCT patient_durable_key)
    FROM cardiac_cohort JOIN latest_acuity_scores USING (encounter_key)
) covered (block_name, covered_stays, covered_patients)
