WITH categories AS (
    SELECT DISTINCT unnest([1, 2, 3, 4]) AS column_no, unnest([geo, indic_bt, cpa2_1, unit]) AS category
    FROM observations
),
slots AS (
    SELECT *, row_number() OVER (ORDER BY column_no, category) - 1 AS slot FROM categories WHERE category IS NOT NULL
)
SELECT row_id,
       (SELECT count(*) FROM slots) AS vector_size,
       (SELECT slot FROM slots WHERE column_no = 1 AND category = geo) AS geo_slot,
       (SELECT slot FROM slots WHERE column_no = 2 AND category = indic_bt) AS indic_bt_slot,
       (SELECT slot FROM slots WHERE column_no = 3 AND category = cpa2_1) AS cpa2_1_slot,
       (SELECT slot FROM slots WHERE column_no = 4 AND category = unit) AS unit_slot
FROM observations
