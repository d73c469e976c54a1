-- The labelled stays of each class per numeric feature and value.
-- uses: feature_values
SELECT column_name, x, count(*) FILTER (readmitted = 1) AS positives, count(*) FILTER (readmitted = 0) AS negatives
FROM feature_values
WHERE column_kind = 'numeric' AND readmitted IN (0, 1)
GROUP BY ALL
