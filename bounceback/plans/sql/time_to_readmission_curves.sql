-- uses: cardiac_cohort, forward_readmission_labels, latest_lace_bands
WITH stays AS (
    SELECT if(b.lace_score IS NULL, 'unknown', b.lace) AS band, DATE '2020-01-15' - c.discharge_date AS follow_up,
        (readmit_in_days <= follow_up) IS TRUE AS returned, if(returned, readmit_in_days, follow_up)::INT AS day_number
    FROM cardiac_cohort c
    JOIN forward_readmission_labels USING (encounter_key)
    LEFT JOIN latest_lace_bands b USING (encounter_key)
    WHERE (readmit_in_days < 0) IS NOT TRUE
), days AS (
    SELECT band AS lace, day_number,
        (SELECT count(*) FROM stays o WHERE o.band = s.band AND o.day_number >= s.day_number) AS at_risk_count,
        count(*) FILTER (returned) AS readmit_count, count(*) FILTER (NOT returned) AS censored_count
    FROM stays s
    GROUP BY band, day_number
)
SELECT *, (
    SELECT product(1 - o.readmit_count / o.at_risk_count)
    FROM days o WHERE o.lace = d.lace AND o.day_number <= d.day_number
) AS readmission_free_share
FROM days d
