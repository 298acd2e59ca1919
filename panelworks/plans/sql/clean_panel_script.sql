-- uses: script_measure as measure, expanded_measure
SELECT row_id, geo, time_period, obs_value, source_geo
FROM expanded_measure
JOIN (
    SELECT geo, quantile_cont(obs_value, 0.25) AS q1, quantile_cont(obs_value, 0.75) AS q3
    FROM expanded_measure GROUP BY geo
) USING (geo)
WHERE obs_value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
