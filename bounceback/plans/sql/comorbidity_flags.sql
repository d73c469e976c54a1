-- uses: diagnosis_groups
SELECT encounter_key, (COLUMNS(* EXCLUDE (encounter_key)) > 0)::INT
FROM (
    SELECT encounter_key, comorbidity_group
    FROM admissions
    LEFT JOIN diagnosis_events USING (encounter_key)
    LEFT JOIN diagnosis_groups USING (diagnosis_key)
)
PIVOT (count(*) FOR comorbidity_group IN (
    'chf', 'cardiac_arhythmias', 'valvular_disease', 'pcd', 'pvd', 'hyper_uncomp', 'hypertension', 'paralysis',
    'cpd', 'o_neuro_d', 'diabetes_uncomp', 'diabetes_comp', 'hypothyroidism', 'renal_failure', 'liver_disease',
    'peptic_ulcer_de_bleed', 'aids_hiv', 'metastatic_cancer', 'solid_tumour_wm', 'rheumatoid_acd',
    'coagulopathy', 'obesity', 'weight_loss', 'fluid_elect_d', 'blood_loss_anaemia', 'deficiency_anaemia',
    'alcohol_abuse', 'drug_abuse', 'psychoses', 'depression'
))
