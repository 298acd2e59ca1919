-- The rows of `vintage`, numbered so that `row_id` orders a year's rows by source area and product.
SELECT row_number() OVER (ORDER BY geo, cpa2_1, indic_bt, unit, time_period) AS row_id, * FROM vintage
