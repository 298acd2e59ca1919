-- uses: feature_table
SELECT row_id, geo, time_period, label_variation, label_code, class_weight
FROM feature_table
LEFT JOIN (
    SELECT label_variation,
           CAST(row_number() OVER (ORDER BY label_variation) - 1 AS INT) AS label_code,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM feature_table WHERE time_period <= 2016 GROUP BY label_variation
) USING (label_variation)
