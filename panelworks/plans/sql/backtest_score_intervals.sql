-- uses: regression_metrics, classifier_ranking
SELECT metric, model_name, count(*) AS n_rounds, avg(score) AS mean_score,
       quantile_cont(score, 0.025) AS ci_low, quantile_cont(score, 0.975) AS ci_high
FROM (
    SELECT 'rmse' AS metric, model_name, round_no, rmse AS score FROM regression_metrics
    UNION ALL
    SELECT 'weighted_f1', model_name, round_no, weighted_f1 FROM classifier_ranking
)
WHERE round_no > 0
GROUP BY ALL
