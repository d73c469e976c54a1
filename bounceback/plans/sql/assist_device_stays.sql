-- uses: finished_stays, calendar
SELECT DISTINCT encounter_key, 1 AS vad
FROM finished_stays s
JOIN procedure_events p USING (encounter_key)
JOIN calendar c ON c.date_key = p.procedure_start_date_key
JOIN lookups l ON l.lookup_kind = 'procedure' AND l.lookup_key = p.procedure_key
WHERE c.on_date BETWEEN s.admit_date AND s.discharge_date
    AND regexp_matches(lower(l.entry_name), ' vad|ventricular assist device')
