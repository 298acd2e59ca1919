WITH content AS (
    SELECT * EXCLUDE (row_id) REPLACE (CASE WHEN isfinite(obs_value) THEN obs_value + 0.0 END AS obs_value)
    FROM observations
),
marked AS (
    SELECT *, content AS whole_row,
           count(*) OVER (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period) AS rows_in_year,
           time_period - lag(time_period) OVER (PARTITION BY indic_bt, cpa2_1, unit, geo ORDER BY time_period) AS step
    FROM content
)
SELECT indic_bt, cpa2_1, unit, geo,
       count(*) AS n_rows,
       count(*) - count(DISTINCT whole_row) AS n_repeated_rows,
       count(*) - count(obs_value) AS n_missing_values,
       count(*) - count(time_period) AS n_undated,
       count(DISTINCT time_period) AS n_years,
       count(DISTINCT time_period) FILTER (rows_in_year > 1) AS n_repeated_years,
       min(time_period) AS first_year,
       max(time_period) AS last_year,
       coalesce(last_year - first_year + 1 - n_years, 0) AS n_gap_years,
       CAST(greatest(max(step) - 1, 0) AS BIGINT) AS longest_gap
FROM marked
GROUP BY indic_bt, cpa2_1, unit, geo
