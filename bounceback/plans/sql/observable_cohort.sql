-- The cohort stays after which a return could be seen, with the patient's number of them so far.
-- uses: cardiac_cohort, stay_categories
WITH kept AS (
    SELECT c.*
    FROM cardiac_cohort c
    JOIN stay_categories USING (encounter_key)
    WHERE discharge_disposition NOT IN ('Expired', 'Acute')
)
SELECT s.*, (
    SELECT count(*) FROM kept o WHERE o.patient_durable_key = s.patient_durable_key AND o.admit_date <= s.discharge_date
) AS admits_with_same_diagnosis
FROM kept s
