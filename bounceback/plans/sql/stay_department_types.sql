-- uses: department_types
SELECT a.encounter_key, first_unit.department_type AS admitting_department_type,
    last_unit.department_type AS discharge_department_type
FROM admissions a
JOIN department_types first_unit ON first_unit.department_key = a.admitting_department_key
JOIN department_types last_unit ON last_unit.department_key = a.department_key
