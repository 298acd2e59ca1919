-- The stored forecasts that can be scored.
SELECT *, actual - predicted AS residual FROM cost_backtests WHERE isfinite(actual) AND isfinite(predicted)
