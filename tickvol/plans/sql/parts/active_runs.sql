SELECT r.*, attr_value AS model_type,
    row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, r.run_id) AS recency_rank
FROM model_runs r
LEFT JOIN run_attributes a ON a.run_id = r.run_id AND kind = 'param' AND attr_key = 'model_type'
WHERE lifecycle_stage = 'active'
