-- uses: observable_cohort, stay_demographics, stay_categories, stay_department_types, assist_device_stays
-- uses: hospital_problem_counts, latest_lace_bands, latest_acuity_scores, comorbidity_flags_all_groups
-- uses: forward_readmission_labels, prior_year_utilization, stay_lookback_visits, transplants_by_discharge
SELECT
    readmit_within_30days,
    readmit_in_days,
    prior_admit_within_one_year,
    total_admits_within_last_year,
    coalesce(avg_los, 0) AS avg_los,
    coalesce(expected_minus_actual_los, 0) AS expected_minus_actual_los,
    ed_visits_within_last_6months,
    c.encounter_key,
    c.patient_durable_key,
    strftime(c.admit_date, '%Y%m%d')::BIGINT AS inpatient_admission_date_key,
    c.admit_date,
    strftime(c.discharge_date, '%Y%m%d')::BIGINT AS discharge_date_key,
    c.discharge_date,
    c.age,
    [
        sex, smoking_status, marital_status, patient_class,
        if(hospital_service = 'Unknwon', 'Unknown', hospital_service), admission_type, admission_source,
        discharge_disposition, upper(payor_financial_class), admitting_department_type,
        discharge_department_type, if(lace_score IS NULL, 'unknown', lace)
    ] AS categories,
    in_california,
    admits_with_same_diagnosis,
    outpatient_visit_canceled,
    lung_transplant,
    heart_transplant,
    coalesce(vad, 0) AS vad,
    coalesce(hosp_problem_cnt, 0) AS hosp_problem_cnt,
    coalesce(COLUMNS(workload.* EXCLUDE (encounter_key, score_instant)), 0),
    [
        chf, cardiac_arhythmias, valvular_disease, pcd, pvd, hyper_uncomp, hypertension, paralysis, cpd,
        o_neuro_d, diabetes_uncomp, diabetes_comp, hypothyroidism, renal_failure, liver_disease,
        peptic_ulcer_de_bleed, aids_hiv, metastatic_cancer, solid_tumour_wm, rheumatoid_acd, coagulopathy,
        obesity, weight_loss, fluid_elect_d, blood_loss_anaemia, deficiency_anaemia, alcohol_abuse, drug_abuse,
        psychoses, depression, lymphoma
    ] AS comorbidities
FROM observable_cohort c
JOIN stay_demographics USING (encounter_key, patient_durable_key)
JOIN stay_categories USING (encounter_key)
JOIN stay_department_types USING (encounter_key)
LEFT JOIN assist_device_stays USING (encounter_key)
LEFT JOIN hospital_problem_counts USING (encounter_key)
LEFT JOIN latest_lace_bands USING (encounter_key)
LEFT JOIN latest_acuity_scores workload USING (encounter_key)
JOIN comorbidity_flags_all_groups USING (encounter_key)
JOIN forward_readmission_labels USING (encounter_key, patient_durable_key)
JOIN prior_year_utilization USING (encounter_key)
JOIN stay_lookback_visits USING (encounter_key)
JOIN transplants_by_discharge USING (encounter_key)
