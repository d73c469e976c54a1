-- uses: cardiac_cohort, backward_readmission_labels, rule_outcomes
SELECT coalesce(r.outcome, a.hospital_service) AS hospital_service, count(*) AS stay_count,
    count(DISTINCT a.patient_durable_key) AS patient_count, sum(readmit_within_30days)::BIGINT AS readmit_count,
    avg(readmit_within_30days) AS readmit_rate
FROM cardiac_cohort
JOIN admissions a USING (encounter_key)
JOIN backward_readmission_labels USING (encounter_key)
LEFT JOIN rule_outcomes r ON r.rule_set = 'service' AND r.raw_value = a.hospital_service
GROUP BY 1
