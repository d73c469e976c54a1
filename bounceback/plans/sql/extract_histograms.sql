-- uses: extract_columns, extract_numbers
SELECT column_name, bin_index::INT AS bin_index, range_low, range_high,
    count(*) FILTER (least(floor((10 * (x - range_low)) / (range_high - range_low)), 9) = bin_index) AS row_count
FROM (
    SELECT column_name, unnest(range(10)) AS bin_index,
        min(x) - if(min(x) = max(x), 0.5, 0) AS range_low, max(x) + if(min(x) = max(x), 0.5, 0) AS range_high
    FROM extract_numbers
    JOIN extract_columns USING (column_name)
    WHERE column_role != 'identifier'
    GROUP BY column_name
)
JOIN extract_numbers USING (column_name)
GROUP BY 1, 2, 3, 4
