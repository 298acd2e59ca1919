-- uses: reported_changes
SELECT geo, n_rows, last_year AS time_period, latest[1] AS obs_value,
       list_avg(latest[1:3]) AS rolling_mean_3,
       list_avg(latest[1:5]) AS rolling_mean_5,
       coalesce(list_stddev_samp(latest[1:3]), 0) AS rolling_std_3,
       coalesce((latest[1] - latest[3]) / 2, 0) AS slope_3
FROM (
    SELECT geo, count(*) AS n_rows, max(time_period) AS last_year,
           list(obs_value ORDER BY time_period DESC, row_id DESC) AS latest
    FROM reported_changes GROUP BY geo
)
