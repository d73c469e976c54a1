-- uses: recent_ed_visits
SELECT patient_durable_key, sum(visits)::BIGINT AS ed_visits_within_last_6months FROM recent_ed_visits GROUP BY ALL
