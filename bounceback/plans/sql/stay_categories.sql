-- uses: rule_outcomes
SELECT a.encounter_key,
    if(starts_with(a.patient_class, '*'), 'Unknown', a.patient_class) AS patient_class,
    coalesce(service.outcome, a.hospital_service) AS hospital_service,
    if(starts_with(a.admission_type, '*'), 'Unknown', a.admission_type) AS admission_type,
    coalesce(origin.outcome, 'Other') AS admission_source,
    coalesce(disposition.outcome, a.discharge_disposition) AS discharge_disposition,
    CASE
        WHEN starts_with(payor.entry_name, '*') THEN 'OTHER'
        WHEN starts_with(lower(payor.entry_name), 'pending') THEN regexp_replace(payor.entry_name, 'pending ', '', 'gi')
        WHEN lower(rtrim(payor.entry_name, ' ')) = 'blue cross' THEN 'Commercial'
        ELSE upper(payor.entry_name)
    END AS payor_financial_class
FROM admissions a
JOIN lookups payor ON payor.lookup_kind = 'coverage' AND payor.lookup_key = a.primary_coverage_key
LEFT JOIN rule_outcomes service ON service.rule_set = 'service' AND service.raw_value = a.hospital_service
LEFT JOIN rule_outcomes origin ON origin.rule_set = 'source' AND origin.raw_value = a.admission_source
LEFT JOIN rule_outcomes disposition
    ON disposition.rule_set = 'disposition' AND disposition.raw_value = a.discharge_disposition
