-- The rounded mean of each area and year, in tenths.
-- uses: clean_panel
SELECT geo, time_period, round_even(sum(round(obs_value * 10)) / count(*), 0) AS tenths
FROM clean_panel GROUP BY ALL
