-- uses: observation_states
SELECT indic_bt, cpa2_1, unit, geo, time_period, obs_value, obs_flag, revision_id
FROM observation_states
QUALIFY version_no = max(version_no) OVER (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period) AND NOT withdrawn
