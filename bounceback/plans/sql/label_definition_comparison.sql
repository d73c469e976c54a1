-- uses: cardiac_cohort, backward_readmission_labels, forward_readmission_labels
SELECT cells.*, count(s.encounter_key) AS stay_count,
    count(s.encounter_key) / nullif((SELECT count(*) FROM cardiac_cohort), 0) AS stay_share
FROM (
    SELECT (n // 4)::INT AS backward_label, (n // 2 % 2)::INT AS prior_admit_within_one_year,
        (n % 2)::INT AS forward_label
    FROM range(8) numbers (n)
) cells
LEFT JOIN (
    SELECT encounter_key, b.readmit_within_30days AS backward_label, b.prior_admit_within_one_year,
        f.readmit_within_30days AS forward_label
    FROM cardiac_cohort
    JOIN backward_readmission_labels b USING (encounter_key)
    JOIN forward_readmission_labels f USING (encounter_key)
) s USING (backward_label, prior_admit_within_one_year, forward_label)
GROUP BY 1, 2, 3
