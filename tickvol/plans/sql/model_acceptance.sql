SELECT model_name, f1, fp / nullif(fp + tn, 0) AS false_positive_rate, pr_auc,
    pr_auc / nullif(max(pr_auc) FILTER (model_name = 'baseline') OVER (), 0) - 1
        AS gain_over_baseline,
    pr_auc > 0.65 AS meets_target, gain_over_baseline >= 0.1 AS beats_baseline
FROM {ranking_metrics} JOIN {tuned_evaluation} USING (model_name, split_name)
WHERE split_name = 'test' AND threshold_kind = 'tuned'
