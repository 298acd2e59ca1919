-- uses: usable_calls
WITH votes AS (
    SELECT model_name, case_id, true_label, pred_label, count(*) AS n FROM usable_calls WHERE round_no > 0 GROUP BY ALL
),
cases AS (
    SELECT model_name, sum(n) AS n_all,
           coalesce(sum(n) FILTER (pred_label <> true_label), 0) / sum(n) AS loss,
           CAST(first(pred_label ORDER BY n DESC, pred_label) <> true_label AS INT) AS bias,
           1 - max(n) / sum(n) AS pred_variance
    FROM votes GROUP BY model_name, case_id, true_label
)
SELECT model_name, count(*) AS n_cases, CAST(sum(n_all) AS BIGINT) AS n_predictions,
       avg(loss) AS loss, avg(bias) AS bias, avg(pred_variance) AS pred_variance
FROM cases GROUP BY model_name
