-- uses: default_measure as measure, expanded_measure
SELECT row_id, geo, time_period, obs_value, source_geo, src_order,
       count(*) FILTER (is_copy) OVER (PARTITION BY geo, time_period) AS n_candidates
FROM expanded_measure
QUALIFY NOT is_copy OR row_number() OVER (PARTITION BY geo, time_period ORDER BY src_order, row_id) = 1
