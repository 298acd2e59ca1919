-- uses: usable_forecasts
SELECT case_id, model_name, round_no, actual, predicted, residual,
       min(actual) OVER run AS actual_min, max(actual) OVER run AS actual_max
FROM usable_forecasts
WINDOW run AS (PARTITION BY model_name, round_no)
