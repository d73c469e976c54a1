-- Every admission with its two dates, null where the key is no calendar day.
-- uses: calendar
SELECT a.*, admitted.on_date AS admit_date, discharged.on_date AS discharge_date,
    lower(rtrim(a.hospital_service, ' ')) NOT IN ('obstetrics gynecology', 'labor and delivery', 'newborn')
        AS service_counts
FROM admissions a
LEFT JOIN calendar admitted ON admitted.date_key = a.inpatient_admission_date_key
LEFT JOIN calendar discharged ON discharged.date_key = a.discharge_date_key
