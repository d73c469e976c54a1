-- uses: cardiac_cohort
SELECT patient_durable_key, count(*) AS admits_with_same_diagnosis FROM cardiac_cohort GROUP BY ALL
