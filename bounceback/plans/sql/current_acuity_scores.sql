-- The last workload scoring of every stay, finished or not.
-- uses: dated_admissions, calendar
SELECT v.* EXCLUDE (score_date_key)
FROM acuity_scores v
JOIN dated_admissions s ON s.encounter_key = v.encounter_key
JOIN calendar c ON c.date_key = v.score_date_key
WHERE c.on_date BETWEEN s.admit_date AND coalesce(s.discharge_date, c.on_date)
QUALIFY row_number() OVER (
    PARTITION BY v.encounter_key
    ORDER BY
        score_instant DESC NULLS LAST, total_score DESC NULLS LAST, medication_score DESC NULLS LAST,
        assessment_score DESC NULLS LAST, risk_score DESC NULLS LAST, order_score DESC NULLS LAST,
        line_drain_airway_score DESC NULLS LAST, activities_of_daily_living_score DESC NULLS LAST
) = 1
