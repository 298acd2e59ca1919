-- uses: ingest_and_expand
SELECT row_id, geo, time_period, obs_value, n_years
FROM ingest_and_expand
JOIN (
    SELECT geo, count(DISTINCT time_period) AS n_years
    FROM ingest_and_expand WHERE obs_value IS NOT NULL GROUP BY geo
) USING (geo)
WHERE n_years >= 10
