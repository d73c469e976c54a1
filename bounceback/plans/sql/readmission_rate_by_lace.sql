-- uses: cardiac_cohort, forward_readmission_labels, latest_lace_bands
SELECT if(b.lace_score IS NULL, 'unknown', b.lace) AS lace, count(*) AS stay_count,
    sum(readmit_within_30days)::BIGINT AS readmit_count, avg(readmit_within_30days) AS readmit_rate,
    avg(b.lace_score) AS mean_lace_score
FROM cardiac_cohort
JOIN forward_readmission_labels USING (encounter_key)
LEFT JOIN latest_lace_bands b USING (encounter_key)
GROUP BY 1
