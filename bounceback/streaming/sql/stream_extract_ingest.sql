SELECT coalesce(strftime(admitted, '%Y%m')::INT, 0) AS admit_month, count(*) AS stay_count,
    count(*) FILTER (readmit_within_30days IN (0, 1)) AS labelled_count,
    count(*) FILTER (readmit_within_30days = 1) AS positive_count,
    positive_count / nullif(labelled_count, 0) AS positive_share
FROM (
    SELECT DISTINCT encounter_key, readmit_within_30days,
        try_strptime(regexp_extract(inpatient_admission_date_key::VARCHAR, '^[0-9]{8}$'), '%Y%m%d') AS admitted
    FROM stay_extract
)
GROUP BY 1
