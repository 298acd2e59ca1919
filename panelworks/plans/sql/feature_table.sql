-- uses: clean_panel
WITH tenths AS (SELECT *, round(obs_value * 10) AS v FROM clean_panel),
steps AS (
    SELECT *, lead(obs_value) OVER series AS target_cost, lag(obs_value) OVER series AS prev_cost,
           lag(v) OVER series AS p
    FROM tenths
    WINDOW series AS (PARTITION BY geo ORDER BY time_period, row_id)
)
SELECT row_id, geo, time_period, obs_value, target_cost, prev_cost,
       CASE WHEN p = 0 THEN 100 ELSE round_even(1000 * (v - p) / p, 0) / 10 + 0.0 END AS var_perc,
       CASE WHEN 100 * abs(v - p) <= 15 * abs(p) THEN 'stabile'
            WHEN (v > p) = (p >= 0) THEN 'aumento'
            ELSE 'diminuzione' END AS label_variation,
       round_even(sum(v) OVER last_3 / count(*) OVER last_3, 0) / 10 + 0.0 AS rolling_mean_3,
       round_even(sum(v) OVER last_5 / count(*) OVER last_5, 0) / 10 + 0.0 AS rolling_mean_5,
       round(coalesce(stddev_samp(v) OVER last_3, 0)) / 10 AS rolling_std_3,
       coalesce(round_even(10 * v / nullif(lag(v, 3) OVER series, 0) - 10, 0), 0) / 10 + 0.0 AS pct_change_3,
       CAST(var_perc > 0 AS INT) AS grew_last_year,
       coalesce(round_even((v - lag(v, 2) OVER series) / 2, 0), 0) / 10 + 0.0 AS slope_3
FROM steps
WHERE target_cost IS NOT NULL AND p IS NOT NULL AND NOT (v = 0 AND p = 0)
WINDOW series AS (PARTITION BY geo ORDER BY time_period, row_id),
       last_3 AS (PARTITION BY geo ORDER BY time_period, row_id ROWS 2 PRECEDING),
       last_5 AS (PARTITION BY geo ORDER BY time_period, row_id ROWS 4 PRECEDING)
