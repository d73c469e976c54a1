-- One row per distinct stay and feature: its text, and for numeric features the number that models see.
-- uses: extract_columns
SELECT stay AS encounter_key, readmitted, in_fit, c.column_name, c.column_position, c.column_kind,
    if(c.column_kind = 'text', value_text, NULL) AS category_value,
    CASE
        WHEN c.column_kind = 'text' THEN (value_text IS NOT NULL)::DOUBLE
        WHEN isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE)
        ELSE 0
    END AS x
FROM (
    SELECT DISTINCT encounter_key AS stay, readmit_within_30days AS readmitted,
        inpatient_admission_date_key < 20190101 AS in_fit, COLUMNS(*)::VARCHAR
    FROM stay_extract
)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (stay, readmitted, in_fit))))
JOIN extract_columns c USING (column_name)
WHERE c.column_role = 'feature'
