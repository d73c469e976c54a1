-- Means are taken in whole tenths, where an exact half is also exact in floating point.
-- uses: countable_stays
SELECT s.encounter_key, (count(p.encounter_key) > 0)::INT AS prior_admit_within_one_year,
    count(p.encounter_key) AS total_admits_within_last_year,
    round((10 * sum(p.los))::DOUBLE / count(p.los)) / 10 AS avg_los,
    round((10 * sum(p.excess))::DOUBLE / count(p.excess)) / 10 AS expected_minus_actual_los
FROM countable_stays s
LEFT JOIN countable_stays p
    ON p.patient_durable_key = s.patient_durable_key AND s.admit_date - p.admit_date BETWEEN 1 AND 365
GROUP BY s.encounter_key
