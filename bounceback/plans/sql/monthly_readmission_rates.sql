-- uses: countable_stays, forward_readmission_labels
SELECT date_trunc('month', discharge_date)::DATE AS discharge_month, count(*) AS stay_count,
    sum(readmit_within_30days)::BIGINT AS readmit_count, avg(readmit_within_30days) AS readmit_rate,
    avg(readmit_in_days) FILTER (readmit_within_30days = 1) AS mean_days_to_readmit
FROM countable_stays
JOIN forward_readmission_labels USING (encounter_key)
WHERE discharge_date < DATE '2019-12-16'
GROUP BY 1
