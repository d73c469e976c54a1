-- uses: extract_columns, feature_values
SELECT (row_number() OVER (ORDER BY c.column_kind, c.column_position, category_value) - 1)::INT AS slot_index,
    concat_ws('=', column_name, category_value) AS slot_name, column_name AS source_column, category_value,
    count(x) AS nonzero_count
FROM extract_columns c
LEFT JOIN (SELECT * FROM feature_values WHERE in_fit AND x != 0) USING (column_name)
WHERE c.column_role = 'feature' AND (c.column_kind = 'numeric' OR category_value IS NOT NULL)
GROUP BY c.column_kind, c.column_position, column_name, category_value
