-- uses: clean_panel_script
WITH steps AS (
    SELECT *, lead(obs_value) OVER series AS target_cost, lag(obs_value) OVER series AS prev_cost
    FROM clean_panel_script
    WINDOW series AS (PARTITION BY geo ORDER BY time_period, row_id)
)
SELECT row_id, geo, time_period, obs_value, target_cost, prev_cost,
       coalesce(100 * (obs_value - prev_cost) / nullif(prev_cost, 0), 0) AS var_perc,
       CASE WHEN var_perc > 20 + 1e-9 THEN 'aumento'
            WHEN var_perc < -20 - 1e-9 THEN 'diminuzione'
            ELSE 'stabile' END AS label_variation,
       avg(obs_value) OVER last_3 AS rolling_mean_3,
       coalesce(stddev_samp(obs_value) OVER last_3, 0) AS rolling_std_3,
       coalesce(obs_value / nullif(lag(obs_value, 3) OVER series, 0) - 1, 0) AS pct_change_3,
       CAST(var_perc > 1e-9 AS INT) AS grew_last_year,
       coalesce((obs_value - lag(obs_value, 2) OVER series) / 2, 0) AS slope_3
FROM steps
WHERE prev_cost IS NOT NULL AND NOT (obs_value = 0 AND prev_cost = 0)
WINDOW series AS (PARTITION BY geo ORDER BY time_period, row_id),
       last_3 AS (PARTITION BY geo ORDER BY time_period, row_id ROWS 2 PRECEDING)
