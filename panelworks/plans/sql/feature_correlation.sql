-- uses: feature_table
WITH listed AS (
    SELECT ['obs_value', 'rolling_mean_3', 'rolling_std_3', 'grew_last_year',
            'pct_change_3', 'rolling_mean_5', 'slope_3'] AS names,
           [obs_value, rolling_mean_3, rolling_std_3, grew_last_year, pct_change_3, rolling_mean_5, slope_3] AS xs
    FROM (SELECT * FROM feature_table UNION ALL BY NAME SELECT NULL AS obs_value)
),
pairs AS (
    SELECT feature_a, a, unnest(names) AS feature_b, unnest(xs) AS b
    FROM (SELECT *, unnest(names) AS feature_a, unnest(xs) AS a FROM listed)
)
SELECT feature_a, feature_b, count(a) AS n_rows,
       CASE WHEN max(a) > min(a) AND max(b) > min(b) THEN abs(corr(a, b)) END AS abs_corr
FROM pairs GROUP BY ALL
