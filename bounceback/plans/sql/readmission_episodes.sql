-- uses: countable_stays
SELECT first(encounter_key ORDER BY admit_date, encounter_key) AS first_encounter_key, patient_durable_key,
    min(admit_date) AS start_date, max(discharge_date) AS end_date, count(*) AS stay_count
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY patient_durable_key ORDER BY admit_date, encounter_key) AS episode
    FROM (
        SELECT *, coalesce(admit_date - max(discharge_date) OVER earlier > 30, true)::INT AS opens
        FROM countable_stays
        WINDOW earlier AS (
            PARTITION BY patient_durable_key ORDER BY admit_date, encounter_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
)
GROUP BY patient_durable_key, episode
