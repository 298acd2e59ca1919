-- uses: feature_table
WITH steps AS (
    SELECT unnest([10, 15, 20]) AS threshold, round(obs_value * 10) AS v, round(prev_cost * 10) AS p,
           label_variation AS original
    FROM feature_table
),
relabelled AS (
    SELECT *, CASE WHEN 100 * abs(v - p) <= threshold * abs(p) THEN 'stabile'
                   WHEN (v > p) = (p >= 0) THEN 'aumento'
                   ELSE 'diminuzione' END AS label_variation
    FROM steps
),
grid AS (
    SELECT threshold, unnest(['aumento', 'diminuzione', 'stabile']) AS label_variation
    FROM (SELECT unnest([10, 15, 20]) AS threshold)
)
SELECT threshold, label_variation, count(v) AS n_rows,
       count(v) / nullif((SELECT count(*) FROM feature_table), 0) AS share,
       count(*) FILTER (original <> label_variation) AS n_changed
FROM grid LEFT JOIN relabelled USING (threshold, label_variation)
GROUP BY threshold, label_variation
