-- uses: lace_confusion_matrix
WITH classes AS (
    SELECT hit.true_label::VARCHAR AS class_name,
        coalesce(hit.stay_count / nullif(hit.stay_count + wrong.stay_count, 0), 0) AS precision_score,
        coalesce(hit.stay_count / nullif(hit.stay_count + missed.stay_count, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        hit.stay_count + missed.stay_count AS support_count
    FROM lace_confusion_matrix hit
    JOIN lace_confusion_matrix missed ON missed.true_label = hit.true_label AND missed.predicted_label != hit.true_label
    JOIN lace_confusion_matrix wrong ON wrong.predicted_label = hit.true_label AND wrong.true_label != hit.true_label
    WHERE hit.true_label = hit.predicted_label
)
SELECT *, (
    SELECT coalesce(sum(stay_count) FILTER (true_label = predicted_label) / nullif(sum(stay_count), 0), 0)
    FROM lace_confusion_matrix
) AS accuracy
FROM (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro avg', avg(COLUMNS('_score$')), sum(support_count)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(COLUMNS('_score$') * support_count) / greatest(sum(support_count), 1),
        sum(support_count)::BIGINT
    FROM classes
)
