-- The observations as they stood at the start of October 2025.
-- uses: observation_states
SELECT indic_bt, cpa2_1, unit, geo, time_period, obs_value
FROM observation_states
WHERE version_no = 0 OR published_at <= TIMESTAMP '2025-10-01'
QUALIFY version_no = max(version_no) OVER (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period) AND NOT withdrawn
