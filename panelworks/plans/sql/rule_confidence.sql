-- uses: feature_table
SELECT scope, geo, count(*) AS n_rows,
       count(*) FILTER (is_match) AS n_matches,
       count(*) FILTER (is_match AND rose) AS n_hits,
       n_hits / nullif(n_matches, 0) AS confidence,
       count(*) FILTER (rose) / count(*) AS base_rate
FROM (
    SELECT unnest(['geo', 'all']) AS scope, unnest([geo, '*']) AS geo,
           pct_change_3 >= 0.15 AND rolling_std_3 >= 5 AS is_match, label_variation = 'aumento' AS rose
    FROM feature_table
)
GROUP BY scope, geo
