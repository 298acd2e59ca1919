-- The modelling table of `vintage`, under the script rules.
-- uses: numbered_vintage as observations, feature_table_script
SELECT f.geo, f.time_period, o.geo AS source_geo, o.cpa2_1, f.* EXCLUDE (row_id, geo, time_period)
FROM feature_table_script f JOIN observations o ON f.row_id = o.row_id
