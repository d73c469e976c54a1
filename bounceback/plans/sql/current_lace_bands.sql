-- The last LACE reading of every stay, finished or not.
-- uses: dated_admissions, calendar
SELECT *, if(lace_score < 5, 'low', if(lace_score < 10, 'moderate', 'high')) AS lace
FROM (
    SELECT encounter_key, c.on_date AS reading_date,
        try_cast(regexp_extract(v.charted_value, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS lace_score
    FROM dated_admissions s
    JOIN flowsheet_values v USING (encounter_key)
    JOIN calendar c USING (date_key)
    JOIN lookups l ON l.lookup_kind = 'flowsheet_row' AND l.lookup_key = v.flowsheet_row_key
    WHERE c.on_date BETWEEN s.admit_date AND coalesce(s.discharge_date, c.on_date)
        AND lower(rtrim(l.entry_name, ' ')) = 'lace+ readmission risk'
)
QUALIFY row_number() OVER (PARTITION BY encounter_key ORDER BY reading_date DESC, lace_score DESC NULLS LAST) = 1
