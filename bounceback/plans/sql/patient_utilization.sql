-- Means are taken in whole tenths, where an exact half is also exact in floating point.
-- uses: admission_history, countable_stays
SELECT patient_durable_key, count(*) - 1 AS total_admits_within_last_year,
    round((10 * sum(los))::DOUBLE / count(los)) / 10 AS avg_los,
    round((10 * sum(excess))::DOUBLE / count(excess)) / 10 AS expected_minus_actual_los
FROM countable_stays
WHERE encounter_key IN (SELECT encounter_key FROM admission_history)
GROUP BY ALL
