-- uses: feature_table
SELECT row_id, geo, time_period, obs_value, target_cost, pct_change_3, rolling_std_3, grew_last_year, label_variation
FROM feature_table WHERE geo IN ('IT', 'DE', 'FR', 'ES', 'PL')
