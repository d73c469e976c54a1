-- uses: current_acuity_scores
SELECT * FROM current_acuity_scores
