-- uses: finished_stays
SELECT *, inpatient_length_of_stay_in_days AS los,
    inpatient_length_of_stay_in_days - expected_inpatient_length_of_stay_in_days AS excess
FROM finished_stays
WHERE patient_durable_key IS NOT NULL AND service_counts
