-- One row per value in the extract, nulls included, written as text.
SELECT column_name, value_text
FROM (SELECT COLUMNS(*)::VARCHAR FROM stay_extract)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
