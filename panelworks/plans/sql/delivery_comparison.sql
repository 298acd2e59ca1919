-- The keys of the delivered series, set against the stored extract.
-- uses: read_extract_files, observation_states
WITH delivered AS (
    SELECT indic_bt, cpa2_1, unit, geo, time_period, obs_value AS delivered_value, file_id,
           count(*) OVER same_key AS n_lines
    FROM read_extract_files
    WHERE status = 'ok' AND COLUMNS(['indic_bt', 'cpa2_1', 'unit', 'geo', 'time_period']) IS NOT NULL
    WINDOW same_key AS (PARTITION BY indic_bt, cpa2_1, unit, geo, time_period)
    QUALIFY (file_id, line_id) = max((file_id, line_id)) OVER same_key
), known AS (
    SELECT * FROM observation_states SEMI JOIN delivered USING (indic_bt, cpa2_1, unit, geo)
    WHERE version_no = 0
)
SELECT indic_bt, cpa2_1, unit, geo, time_period,
       CASE WHEN version_no IS NULL THEN 'added'
            WHEN n_lines IS NULL THEN 'omitted'
            WHEN obs_value IS NOT DISTINCT FROM delivered_value OR abs(obs_value - delivered_value) <= 1e-9 THEN 'unchanged'
            ELSE 'changed' END AS outcome,
       obs_value AS stored_value, delivered_value, file_id, coalesce(n_lines, 0) AS n_lines
FROM known FULL JOIN delivered USING (indic_bt, cpa2_1, unit, geo, time_period)
