-- uses: calendar
SELECT table_name, column_name,
    count(is_row) FILTER (k IS NULL) AS null_count,
    count(is_row) FILTER (k <= 0) AS sentinel_count,
    count(is_row) FILTER (k > 0 AND c.date_key IS NULL) AS impossible_count,
    count(c.date_key) AS real_count, min(c.date_key) AS first_date_key, max(c.date_key) AS last_date_key
FROM (
    SELECT 'admissions', 'inpatient_admission_date_key', list(inpatient_admission_date_key) FROM admissions
    UNION ALL SELECT 'admissions', 'discharge_date_key', list(discharge_date_key) FROM admissions
    UNION ALL SELECT 'ed_visits', 'arrival_date_key', list(arrival_date_key) FROM ed_visits
    UNION ALL SELECT 'outpatient_visits', 'appointment_date_key', list(appointment_date_key) FROM outpatient_visits
    UNION ALL SELECT 'procedure_events', 'procedure_start_date_key', list(procedure_start_date_key)
    FROM procedure_events
    UNION ALL SELECT 'flowsheet_values', 'date_key', list(date_key) FROM flowsheet_values
    UNION ALL SELECT 'acuity_scores', 'score_date_key', list(score_date_key) FROM acuity_scores
) checked (table_name, column_name, all_keys)
LEFT JOIN LATERAL (SELECT unnest(all_keys) AS k, true AS is_row) ON true
LEFT JOIN calendar c ON c.date_key = k
GROUP BY table_name, column_name
