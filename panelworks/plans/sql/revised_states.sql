-- The state in which each usable revision leaves its observation.
SELECT DISTINCT indic_bt, cpa2_1, unit, geo, time_period, revision_id, published_at,
       change_kind = 'withdraw' AS withdrawn,
       CASE WHEN change_kind = 'set' AND isfinite(obs_value) THEN obs_value END AS obs_value, obs_flag
FROM revisions
WHERE COLUMNS(['indic_bt', 'cpa2_1', 'unit', 'geo', 'time_period', 'published_at']) IS NOT NULL
  AND change_kind IN ('set', 'withdraw')
