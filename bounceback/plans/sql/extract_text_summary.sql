-- uses: extract_columns, extract_texts
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(n) AS distinct_count,
    first(value_text ORDER BY n DESC, value_text) AS top_value, max(n) AS top_count
FROM extract_columns
LEFT JOIN (
    SELECT column_name, value_text, count(*) AS n FROM extract_texts WHERE value_text IS NOT NULL GROUP BY ALL
) USING (column_name)
WHERE column_kind = 'text'
GROUP BY column_name
