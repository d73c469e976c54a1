-- uses: extract_columns, extract_texts
SELECT c.*, count(*) FILTER (NOT is_missing) AS present_count, count(*) FILTER (is_missing) AS missing_count
FROM extract_columns c
LEFT JOIN (
    SELECT column_name, value_text IS NULL OR column_kind = 'numeric' AND ends_with(value_text, 'nan') AS is_missing
    FROM extract_texts JOIN extract_columns USING (column_name)
) USING (column_name)
GROUP BY ALL
