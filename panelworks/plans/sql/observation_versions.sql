-- uses: observation_states
SELECT indic_bt, cpa2_1, unit, geo, time_period, version_no, revision_id, obs_value, withdrawn,
       published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period ORDER BY version_no) AS valid_to
FROM observation_states
