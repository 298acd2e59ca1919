-- Every state of every observation: the extract's last row for it, then its revisions.
-- uses: revised_states
SELECT *, CAST(row_number() OVER (
           PARTITION BY indic_bt, cpa2_1, unit, geo, time_period ORDER BY published_at, revision_id
       ) AS INT) AS version_no
FROM revised_states
UNION ALL BY NAME
SELECT indic_bt, cpa2_1, unit, geo, time_period, 0 AS version_no, false AS withdrawn,
       CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value, obs_flag
FROM observations
WHERE COLUMNS(['indic_bt', 'cpa2_1', 'unit', 'geo', 'time_period']) IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period)
