SELECT coalesce(truth::VARCHAR, 'all') AS length_group, count(*) AS stay_count, avg(residual * residual) AS mse,
    sqrt(mse) AS rmse, avg(abs(residual)) AS mean_absolute_residual, max(abs(residual)) AS max_absolute_residual
FROM (
    SELECT inpatient_length_of_stay_in_days AS truth,
        (truth - expected_inpatient_length_of_stay_in_days)::DOUBLE AS residual
    FROM admissions
)
WHERE residual IS NOT NULL
GROUP BY ROLLUP (truth)
HAVING count(*) > 0
