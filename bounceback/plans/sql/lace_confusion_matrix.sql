SELECT true_label, predicted_label, count(DISTINCT encounter_key) AS stay_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (true_label, predicted_label)
LEFT JOIN stay_extract ON readmit_within_30days = true_label AND coalesce(lace = 'high', false)::INT = predicted_label
GROUP BY ALL
