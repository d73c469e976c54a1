-- uses: extract_columns, extract_texts
SELECT column_name, value_text, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INT AS frequency_rank
FROM extract_texts
JOIN extract_columns USING (column_name)
WHERE value_text IS NOT NULL
    AND (column_name = 'readmit_within_30days' OR column_kind = 'text' AND column_role = 'feature')
GROUP BY column_name, value_text
