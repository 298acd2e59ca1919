-- uses: usable_forecasts
SELECT model_name, count(*) AS n_cases, CAST(sum(n) AS BIGINT) AS n_predictions,
       avg(loss) AS loss, avg(bias_sq) AS bias_sq, avg(pred_variance) AS pred_variance
FROM (
    SELECT model_name, count(*) AS n, avg(residual ** 2) AS loss, (avg(predicted) - actual) ** 2 AS bias_sq,
           var_pop(predicted) AS pred_variance
    FROM usable_forecasts WHERE round_no > 0 GROUP BY model_name, case_id, actual
)
GROUP BY model_name
