-- uses: icd_codes
SELECT encounter_key, (COLUMNS(* EXCLUDE (encounter_key)) > 0)::INT
FROM (
    SELECT encounter_key, outcome
    FROM admissions
    LEFT JOIN diagnosis_events USING (encounter_key)
    LEFT JOIN (
        SELECT diagnosis_key, outcome
        FROM icd_codes
        JOIN (
            SELECT outcome, unnest(if(stem = 'g830 - g834', ['g830', 'g831', 'g832', 'g833', 'g834'], [stem])) AS prefix
            FROM (SELECT *, replace(lower(rtrim(match_text, ' ')), '.', '') AS stem FROM coding_rules)
            WHERE rule_set = 'comorbidity'
        ) ON starts_with(replace(icd_code, '.', ''), prefix)
    ) USING (diagnosis_key)
)
PIVOT (count(*) FOR outcome IN (
    'chf', 'cardiac_arhythmias', 'valvular_disease', 'pcd', 'pvd', 'hyper_uncomp', 'hypertension', 'paralysis',
    'cpd', 'o_neuro_d', 'diabetes_uncomp', 'diabetes_comp', 'hypothyroidism', 'renal_failure', 'liver_disease',
    'peptic_ulcer_de_bleed', 'aids_hiv', 'metastatic_cancer', 'solid_tumour_wm', 'rheumatoid_acd',
    'coagulopathy', 'obesity', 'weight_loss', 'fluid_elect_d', 'blood_loss_anaemia', 'deficiency_anaemia',
    'alcohol_abuse', 'drug_abuse', 'psychoses', 'depression', 'lymphoma'
))
