-- uses: extract_columns
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM extract_columns) AS column_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM stay_extract)) AS distinct_row_count,
    count(DISTINCT patient_durable_key) AS patient_count,
    count(*) FILTER (readmit_within_30days = 1) AS positive_count,
    count(*) FILTER (readmit_within_30days = 0) AS negative_count,
    row_count - positive_count - negative_count AS unlabelled_count,
    positive_count / nullif(positive_count + negative_count, 0) AS positive_share,
    count(*) FILTER (discharge_date IS NULL) AS missing_discharge_count
FROM stay_extract
