-- uses: feature_table
SELECT split_name, count(row_id) AS n_rows, count(DISTINCT geo) AS n_geos,
       min(time_period) AS first_year, max(time_period) AS last_year
FROM (VALUES ('train', true), ('test', false)) AS splits(split_name, is_early)
LEFT JOIN feature_table ON is_early = (time_period <= 2016)
GROUP BY split_name
