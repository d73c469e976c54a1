SELECT
    readmit_within_30days, readmit_in_days, prior_admit_within_one_year, total_admits_within_last_year, avg_los,
    expected_minus_actual_los, ed_visits_within_last_6months, encounter_key, patient_durable_key,
    inpatient_admission_date_key, admit_date, discharge_date_key, discharge_date, age, [sex, smoking_status,
    marital_status, patient_class, hospital_service, admission_type, admission_source, discharge_disposition,
    payor_financial_class, admitting_department_type, discharge_department_type, lace] AS categories,
    in_california, admits_with_same_diagnosis, outpatient_visit_canceled, lung_transplant, heart_transplant,
    vad, hosp_problem_cnt, total_score, medication_score, assessment_score, risk_score, order_score,
    line_drain_airway_score, activities_of_daily_living_score, [chf, cardiac_arhythmias, valvular_disease, pcd,
    pvd, hyper_uncomp, hypertension, paralysis, cpd, o_neuro_d, diabetes_uncomp, diabetes_comp, hypothyroidism,
    renal_failure, liver_disease, peptic_ulcer_de_bleed, aids_hiv, metastatic_cancer, solid_tumour_wm,
    rheumatoid_acd, coagulopathy, obesity, weight_loss, fluid_elect_d, blood_loss_anaemia, deficiency_anaemia,
    alcohol_abuse, drug_abuse, psychoses, depression] AS comorbidities, count(*) AS copy_count
FROM stay_extract
GROUP BY ALL
