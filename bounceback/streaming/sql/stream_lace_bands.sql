-- uses: current_lace_bands
SELECT * FROM current_lace_bands
