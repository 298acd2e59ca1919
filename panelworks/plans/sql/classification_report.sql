-- uses: class_scores
SELECT model_name, round_no, 'class' AS row_kind, class_label, precision_score, recall_score, f1_score, support
FROM class_scores
UNION ALL
SELECT model_name, round_no, unnest(['macro', 'weighted', 'accuracy']), '*',
       unnest([avg(precision_score), weighted_avg(precision_score, support), sum(n_correct) / sum(support)]),
       unnest([avg(recall_score), weighted_avg(recall_score, support), sum(n_correct) / sum(support)]),
       unnest([avg(f1_score), weighted_avg(f1_score, support), sum(n_correct) / sum(support)]),
       CAST(sum(support) AS BIGINT)
FROM class_scores GROUP BY model_name, round_no
