SELECT model_name, geo, time_period, avg(observed) AS observed, avg(forecast) AS forecast
FROM (
    SELECT model_name, geo, time_period, obs_value AS observed FROM cost_backtests WHERE isfinite(obs_value)
    UNION ALL BY NAME
    SELECT model_name, geo, time_period + 1 AS time_period, predicted AS forecast
    FROM cost_backtests WHERE isfinite(predicted)
)
WHERE geo IS NOT NULL AND time_period IS NOT NULL
GROUP BY ALL
