-- The Mann-Whitney statistic, from the mean ranks of the positives.
-- uses: extract_columns, feature_score_counts
SELECT column_name,
    (sum(positives * mean_rank) - sum(positives) * (sum(positives) + 1) / 2)
        / nullif(sum(positives) * sum(negatives), 0) AS auc,
    count(x) AS distinct_scores
FROM extract_columns
LEFT JOIN (
    SELECT *,
        sum(positives + negatives) OVER (PARTITION BY column_name ORDER BY x) - (positives + negatives - 1) / 2
            AS mean_rank
    FROM feature_score_counts
) USING (column_name)
WHERE column_kind = 'numeric' AND column_role = 'feature'
GROUP BY column_name
