-- uses: panel_cells
WITH grid AS (
    SELECT geo, round_even(sum(tenths) / count(*), 0) AS area_mean,
           unnest((SELECT list(DISTINCT time_period) FROM panel_cells)) AS time_period
    FROM panel_cells GROUP BY geo
),
filled AS (
    SELECT geo, time_period, coalesce(tenths, area_mean) AS x, tenths IS NULL AS imputed
    FROM grid LEFT JOIN panel_cells USING (geo, time_period)
)
SELECT geo, time_period, x / 10 + 0.0 AS cell_value, imputed,
       CASE WHEN max(x) OVER same_year = min(x) OVER same_year THEN 0
            ELSE (x - avg(x) OVER same_year) / stddev_pop(x) OVER same_year END AS z_score
FROM filled
WINDOW same_year AS (PARTITION BY time_period)
