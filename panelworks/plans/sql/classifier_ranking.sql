-- uses: class_scores
WITH scores AS (
    SELECT model_name, round_no, CAST(sum(support) AS BIGINT) AS n_rows, sum(n_correct) / sum(support) AS accuracy,
           avg(recall_score) AS balanced_accuracy, weighted_avg(f1_score, support) AS weighted_f1
    FROM class_scores WHERE support > 0 GROUP BY model_name, round_no
),
rated AS (SELECT *, weighted_f1 >= max(weighted_f1) OVER (PARTITION BY round_no) - 1e-9 AS is_near_best FROM scores)
SELECT * EXCLUDE (is_near_best),
       row_number() OVER (PARTITION BY round_no ORDER BY is_near_best DESC, model_name) = 1 AS is_best
FROM rated
