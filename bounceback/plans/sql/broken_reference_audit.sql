SELECT table_name, column_name, row_count, row_count - filled AS null_count,
    coalesce(list_count(orphans), 0)::BIGINT AS orphan_count, coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys
FROM (
    SELECT 'admissions', 'patient_durable_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT durable_key FROM patients WHERE is_current = 1))
    FROM (SELECT patient_durable_key AS k FROM admissions)
    UNION ALL
    SELECT 'admissions', 'age_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'duration'))
    FROM (SELECT age_key AS k FROM admissions)
    UNION ALL
    SELECT 'admissions', 'primary_coverage_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'coverage'))
    FROM (SELECT primary_coverage_key AS k FROM admissions)
    UNION ALL
    SELECT 'admissions', 'admitting_department_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'department'))
    FROM (SELECT admitting_department_key AS k FROM admissions)
    UNION ALL
    SELECT 'admissions', 'department_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'department'))
    FROM (SELECT department_key AS k FROM admissions)
    UNION ALL
    SELECT 'diagnosis_events', 'diagnosis_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT diagnosis_key FROM diagnosis_terms))
    FROM (SELECT diagnosis_key AS k FROM diagnosis_events)
    UNION ALL
    SELECT 'procedure_events', 'procedure_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'procedure'))
    FROM (SELECT procedure_key AS k FROM procedure_events)
    UNION ALL
    SELECT 'flowsheet_values', 'flowsheet_row_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'flowsheet_row'))
    FROM (SELECT flowsheet_row_key AS k FROM flowsheet_values)
    UNION ALL
    SELECT 'flowsheet_values', 'flowsheet_template_key', count(*), count(k),
        list(k) FILTER (k NOT IN (SELECT lookup_key FROM lookups WHERE lookup_kind = 'flowsheet_template'))
    FROM (SELECT flowsheet_template_key AS k FROM flowsheet_values)
) checked (table_name, column_name, row_count, filled, orphans)
