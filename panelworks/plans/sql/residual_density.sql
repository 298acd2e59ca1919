-- uses: usable_forecasts
WITH runs AS (
    SELECT model_name, round_no, min(residual) AS low, max(residual) - min(residual) AS span,
           stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth
    FROM usable_forecasts GROUP BY ALL
),
grid AS (
    SELECT *, low + (point_no - 1) * span / 199 AS x
    FROM (SELECT *, CAST(unnest(range(1, 201)) AS INT) AS point_no FROM runs WHERE span >= 1e-6)
)
SELECT model_name, round_no, point_no, x, bandwidth,
       avg(exp(-pow((x - residual) / bandwidth, 2) / 2) / sqrt(2 * pi()) / bandwidth) AS density
FROM grid JOIN usable_forecasts USING (model_name, round_no)
GROUP BY ALL
