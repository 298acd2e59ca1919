-- uses: reported_changes, outlier_summary
WITH judged AS (
    SELECT *, obs_value > upper_fence + 1e-9 AS is_high, obs_value < lower_fence - 1e-9 AS is_low
    FROM reported_changes JOIN outlier_summary USING (geo) WHERE scope = 'geo'
)
SELECT time_period, count(*) AS n_rows,
       count(*) FILTER (is_high) AS n_high,
       count(*) FILTER (is_low) AS n_low,
       count(DISTINCT geo) FILTER (is_high OR is_low) AS n_geos_hit,
       max(obs_value) FILTER (is_high) AS peak_value,
       first(geo ORDER BY obs_value DESC, geo) FILTER (is_high) AS peak_geo
FROM judged GROUP BY time_period
