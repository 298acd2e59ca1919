-- uses: feature_table
WITH tenths AS (SELECT geo, round(pct_change_3 * 10) AS x FROM feature_table),
boxes AS (
    SELECT geo, quantile_cont(x, [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM tenths GROUP BY geo
)
SELECT geo, count(*) AS n_rows, q[1] / 10 AS q1, q[2] / 10 AS q2, q[3] / 10 AS q3,
       min(x) FILTER (x >= low) / 10 AS whisker_low, max(x) FILTER (x <= high) / 10 AS whisker_high,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM tenths JOIN boxes USING (geo)
GROUP BY geo, q
