-- uses: default_measure as measure, expanded_measure
SELECT row_id, geo, time_period, obs_value, source_geo, src_order FROM expanded_measure
