-- uses: current_lace_bands, finished_stays
SELECT * FROM current_lace_bands SEMI JOIN finished_stays USING (encounter_key)
