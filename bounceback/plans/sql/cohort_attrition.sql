-- uses: screened_admissions
SELECT step_number, criterion, count(a.encounter_key) AS stay_count,
    count(DISTINCT a.patient_durable_key) AS patient_count,
    coalesce(lag(count(a.encounter_key)) OVER (ORDER BY step_number) - count(a.encounter_key), 0) AS dropped_count
FROM (
    VALUES (0, 'all'), (1, 'admit_window'), (2, 'discharged'), (3, 'adult'), (4, 'dimensions'),
        (5, 'current_patient'), (6, 'disposition'), (7, 'service'), (8, 'cardiac_diagnosis')
) steps (step_number, criterion)
LEFT JOIN screened_admissions a ON a.last_step >= step_number
GROUP BY step_number, criterion
