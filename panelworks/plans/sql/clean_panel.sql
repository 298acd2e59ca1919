-- uses: ingest_and_expand
WITH scaled AS (
    SELECT *, 10 * coalesce(obs_value, (SELECT avg(obs_value) FROM observations WHERE isfinite(obs_value))) AS x
    FROM ingest_and_expand
),
rounded AS (
    SELECT *, CASE WHEN x - floor(x) = 0.5 THEN 2 * round(x / 2) ELSE round(x) END AS tenths FROM scaled
),
quartiles AS (
    SELECT geo, quantile_cont(tenths, 0.25) AS q1, quantile_cont(tenths, 0.75) AS q3 FROM rounded GROUP BY geo
)
SELECT row_id, geo, time_period, tenths / 10 + 0.0 AS obs_value, rounded.obs_value IS NULL AS imputed
FROM rounded JOIN quartiles USING (geo)
WHERE tenths BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
