-- uses: feature_values, design_slots
SELECT encounter_key, slot_index, slot_name, x AS slot_value
FROM feature_values v
JOIN design_slots s ON s.source_column = v.column_name AND s.category_value IS NOT DISTINCT FROM v.category_value
WHERE x != 0
