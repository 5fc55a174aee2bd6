SELECT run_id, experiment_id, experiment_id || '/' || run_id AS run_path,
    count(*) FILTER (kind = 'param') AS n_params, count(*) FILTER (kind = 'tag') AS n_tags,
    count(*) FILTER (kind = 'metric') AS n_metrics
FROM {active_runs}
LEFT JOIN (
    SELECT run_id, kind FROM run_attributes WHERE kind IN ('param', 'tag')
    UNION ALL SELECT run_id, 'metric' FROM {upsert_latest_metrics}
) USING (run_id)
GROUP BY run_id, experiment_id
