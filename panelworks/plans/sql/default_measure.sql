-- The observations that the default rules study.
SELECT * FROM observations
WHERE indic_bt = 'COST' AND (unit IS NULL OR unit NOT IN ('I15', 'I21'))
