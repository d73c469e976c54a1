-- uses: recent_missed_visits
SELECT patient_durable_key, sum(visits)::BIGINT AS outpatient_visit_canceled FROM recent_missed_visits GROUP BY ALL
