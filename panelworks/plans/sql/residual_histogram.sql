-- uses: usable_forecasts
WITH spans AS (
    SELECT model_name, round_no,
           CASE WHEN max(residual) - min(residual) < 1e-6 THEN 0.5 ELSE 0 END AS margin,
           min(residual) - margin AS low, (max(residual) + margin - low) / 20 AS width
    FROM usable_forecasts GROUP BY model_name, round_no
),
bins AS (SELECT *, CAST(unnest(range(1, 21)) AS INT) AS bin_no FROM spans)
SELECT model_name, round_no, bin_no, low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge,
       count(*) FILTER (residual >= low + (bin_no - 1) * width - 1e-9
                        AND (bin_no = 20 OR residual < low + bin_no * width - 1e-9)) AS n_rows
FROM bins JOIN usable_forecasts USING (model_name, round_no)
GROUP BY ALL
