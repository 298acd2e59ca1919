-- The counts and scores of each class that is true or predicted in a run.
-- uses: usable_calls
SELECT model_name, round_no, class_label,
       count(*) FILTER (true_label = class_label) AS support,
       count(*) FILTER (pred_label = class_label) AS n_predicted,
       count(*) FILTER (true_label = class_label AND pred_label = class_label) AS n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 1) AS precision_score,
       coalesce(n_correct / nullif(support, 0), 1) AS recall_score,
       2 * n_correct / (support + n_predicted) AS f1_score
FROM (SELECT DISTINCT model_name, round_no, unnest([true_label, pred_label]) AS class_label FROM usable_calls)
JOIN usable_calls USING (model_name, round_no)
GROUP BY model_name, round_no, class_label
