-- The yearly cost changes as published.
SELECT row_id, geo, time_period, obs_value
FROM observations
WHERE indic_bt = 'COST' AND unit = 'PCH_SM'
  AND geo IS NOT NULL AND time_period IS NOT NULL AND isfinite(obs_value)
