WITH attributes AS (
    SELECT run_id, max(attr_value) FILTER (kind = 'tag' AND attr_key = 'note') AS note,
        max(number) FILTER (is_number AND attr_key = 'tau') AS tau,
        max(number) FILTER (is_number AND attr_key = 'optimal_threshold') AS optimal_threshold
    FROM (
        SELECT *, try_cast(attr_value AS DOUBLE) AS number,
            kind = 'param' AND isfinite(number) AS is_number
        FROM run_attributes
    )
    GROUP BY run_id
), metrics AS (
    PIVOT {upsert_latest_metrics}
    ON metric_key IN ('val_pr_auc', 'test_pr_auc', 'test_roc_auc', 'test_f1')
    USING max(metric_value) GROUP BY run_id
)
SELECT run_id, experiment_id, run_name, model_type, note, tau, optimal_threshold,
    val_pr_auc, test_pr_auc, test_roc_auc, test_f1, recency_rank,
    row_number() OVER (
        PARTITION BY experiment_id ORDER BY test_pr_auc DESC NULLS LAST, recency_rank
    ) AS quality_rank
FROM {active_runs} LEFT JOIN attributes USING (run_id) LEFT JOIN metrics USING (run_id)
