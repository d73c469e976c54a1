-- uses: cardiac_cohort, forward_readmission_labels, comorbidity_flags
SELECT *, rate_with / nullif(rate_without, 0) AS risk_ratio
FROM (
    SELECT comorbidity_group, count(*) FILTER (has_it = 1) AS stay_count,
        count(*) FILTER (has_it = 1 AND readmit_within_30days = 1) AS readmit_count,
        avg(readmit_within_30days) FILTER (has_it = 1) AS rate_with,
        avg(readmit_within_30days) FILTER (has_it = 0) AS rate_without
    FROM (
        SELECT unnest([
            'chf', 'cardiac_arhythmias', 'valvular_disease', 'pcd', 'pvd', 'hyper_uncomp', 'hypertension',
            'paralysis', 'cpd', 'o_neuro_d', 'diabetes_uncomp', 'diabetes_comp', 'hypothyroidism',
            'renal_failure', 'liver_disease', 'peptic_ulcer_de_bleed', 'aids_hiv', 'metastatic_cancer',
            'solid_tumour_wm', 'rheumatoid_acd', 'coagulopathy', 'obesity', 'weight_loss', 'fluid_elect_d',
            'blood_loss_anaemia', 'deficiency_anaemia', 'alcohol_abuse', 'drug_abuse', 'psychoses', 'depression'
        ]) AS comorbidity_group
    )
    LEFT JOIN (
        SELECT comorbidity_group, has_it, readmit_within_30days
        FROM comorbidity_flags UNPIVOT (has_it FOR comorbidity_group IN (COLUMNS(* EXCLUDE (encounter_key))))
        JOIN cardiac_cohort USING (encounter_key)
        JOIN forward_readmission_labels USING (encounter_key)
    ) USING (comorbidity_group)
    GROUP BY comorbidity_group
)
