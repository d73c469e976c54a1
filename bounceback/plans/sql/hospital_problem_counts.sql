SELECT encounter_key, coalesce(sum(event_count), 0)::BIGINT AS hosp_problem_cnt
FROM diagnosis_events
WHERE lower(rtrim(diagnosis_type, ' ')) = 'hospital problem'
    AND encounter_key IN (SELECT encounter_key FROM admissions)
GROUP BY ALL
