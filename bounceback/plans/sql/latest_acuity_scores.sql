-- uses: current_acuity_scores, finished_stays
SELECT * FROM current_acuity_scores SEMI JOIN finished_stays USING (encounter_key)
