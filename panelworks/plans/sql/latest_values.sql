-- uses: revised_states
SELECT * EXCLUDE (obs_flag), count(*) OVER same_key AS n_revisions
FROM revised_states
WINDOW same_key AS (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period)
QUALIFY row_number() OVER (same_key ORDER BY published_at DESC, revision_id DESC) = 1
