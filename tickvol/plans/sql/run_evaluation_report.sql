WITH recent AS (
    SELECT *, contains(lower(coalesce(run_name, '')), 'baseline') AS is_baseline,
        contains(lower(coalesce(run_name, '')), 'ml_model') AND NOT is_baseline AS is_model
    FROM {active_runs} WHERE recency_rank <= 10
), pairs AS (
    SELECT experiment_id, first(run_id ORDER BY is_baseline DESC, recency_rank) AS baseline_run_id,
        first(run_id ORDER BY CASE WHEN is_model THEN 0 WHEN recency_rank = 2 THEN 1 ELSE 2 END,
            recency_rank) AS ml_run_id,
        unnest([
            'val_pr_auc', 'val_roc_auc', 'val_f1', 'val_precision', 'val_recall',
            'test_pr_auc', 'test_roc_auc', 'test_f1', 'test_precision', 'test_recall',
            'test_true_positives', 'test_false_positives', 'test_true_negatives',
            'test_false_negatives'
        ]) AS metric_key
    FROM recent GROUP BY experiment_id
), latest AS {upsert_latest_metrics}
SELECT p.experiment_id, p.metric_key, baseline_run_id, ml_run_id,
    coalesce(recent.model_type, 'logistic') AS model_type,
    if(b.run_id IS NULL, 0, b.metric_value) AS baseline_value,
    if(m.run_id IS NULL, 0, m.metric_value) AS ml_value,
    CASE WHEN p.metric_key LIKE '%tives' THEN NULL
         WHEN ml_value > baseline_value THEN 'ml' ELSE 'baseline' END AS winner
FROM pairs p
JOIN recent ON recent.run_id = ml_run_id
LEFT JOIN latest b ON b.run_id = baseline_run_id AND b.metric_key = p.metric_key
LEFT JOIN latest m ON m.run_id = ml_run_id AND m.metric_key = p.metric_key
