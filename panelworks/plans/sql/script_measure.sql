-- The observations that the script rules study.
SELECT * FROM observations WHERE indic_bt = 'COST' AND unit = 'PCH_SM'
