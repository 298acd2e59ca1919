-- uses: clean_panel
SELECT CAST(row_number() OVER (ORDER BY geo, time_period, row_id) AS INT) AS row_no,
       row_id, geo, time_period, obs_value
FROM clean_panel
QUALIFY row_no <= 10
