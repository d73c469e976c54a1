-- The extract's columns with their place, kind and role.
SELECT column_name, (row_number() OVER ())::INT AS column_position,
    if(column_type = 'VARCHAR', 'text', 'numeric') AS column_kind,
    CASE
        WHEN column_name IN ('readmit_within_30days', 'readmit_in_days') THEN 'target'
        WHEN ends_with(column_name, '_key') OR ends_with(column_name, '_date') THEN 'identifier'
        ELSE 'feature'
    END AS column_role
FROM (DESCRIBE stay_extract)
