-- The deviation is taken from the minimum, since large keys would otherwise cost it several digits.
-- uses: extract_columns, extract_numbers
SELECT column_name, count(x) AS value_count, favg(x) AS mean_value, stddev_samp(x - least_x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM extract_columns
LEFT JOIN (SELECT *, min(x) OVER (PARTITION BY column_name) AS least_x FROM extract_numbers) USING (column_name)
WHERE column_kind = 'numeric'
GROUP BY column_name
