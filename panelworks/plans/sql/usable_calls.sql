-- The stored direction calls that can be scored.
SELECT * FROM direction_backtests WHERE true_label IS NOT NULL AND pred_label IS NOT NULL
