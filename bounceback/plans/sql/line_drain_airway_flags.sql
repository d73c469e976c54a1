-- uses: finished_stays, calendar
SELECT encounter_key,
    max(1) FILTER (regexp_matches(chart_row, 'central line|centra line')) AS central_line,
    max(1) FILTER (contains(chart_row, 'urinary catheter')) AS urinary_catheter,
    max(1) FILTER (regexp_matches(chart_row, 'tube feeding|feeding tube')) AS feeding_tube,
    max(1) FILTER (contains(chart_row, 'non-surgical airway')) AS non_surgical_airway,
    max(1) FILTER (contains(chart_row, ' trach')) AS trach
FROM (
    SELECT encounter_key, lower(r.entry_name) AS chart_row
    FROM finished_stays s
    JOIN flowsheet_values v USING (encounter_key)
    JOIN calendar c USING (date_key)
    JOIN lookups r ON r.lookup_kind = 'flowsheet_row' AND r.lookup_key = v.flowsheet_row_key
    JOIN lookups t ON t.lookup_kind = 'flowsheet_template' AND t.lookup_key = v.flowsheet_template_key
    WHERE c.on_date BETWEEN s.admit_date AND s.discharge_date AND contains(lower(t.entry_name), ' lda')
)
GROUP BY encounter_key
HAVING coalesce(central_line, urinary_catheter, feeding_tube, non_surgical_airway, trach) = 1
