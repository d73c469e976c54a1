-- uses: feature_score_counts
WITH points AS (
    SELECT column_name AS score_name, row_number() OVER downwards AS point_index, x AS threshold,
        sum(negatives) OVER downwards / sum(negatives) OVER curve AS false_positive_rate,
        sum(positives) OVER downwards / sum(positives) OVER curve AS true_positive_rate
    FROM feature_score_counts
    WHERE ends_with(column_name, '_score')
    WINDOW curve AS (PARTITION BY column_name), downwards AS (PARTITION BY column_name ORDER BY x DESC)
    QUALIFY sum(negatives) OVER curve > 0 AND sum(positives) OVER curve > 0
), strips AS (
    SELECT *,
        (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
            * (true_positive_rate + lag(true_positive_rate, 1, 0) OVER along) / 2 AS area
    FROM (SELECT * FROM points UNION ALL SELECT DISTINCT score_name, 0, NULL, 0, 0 FROM points)
    WINDOW along AS (PARTITION BY score_name ORDER BY point_index)
)
SELECT * EXCLUDE (area), sum(area) OVER (PARTITION BY score_name ORDER BY point_index) AS area_so_far FROM strips
