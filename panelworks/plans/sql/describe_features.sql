-- uses: feature_table
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (
    SELECT COLUMNS(* EXCLUDE (row_id, geo, label_variation))::DOUBLE FROM feature_table
    UNION ALL BY NAME SELECT NULL AS obs_value
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
