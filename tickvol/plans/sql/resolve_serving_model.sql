WITH variants AS (
    SELECT DISTINCT experiment_id, unnest(['ml', 'baseline']) AS model_variant,
        unnest(['boosted', 'logistic']) AS model_type
    FROM model_runs
)
SELECT v.*, run_id AS latest_run_id,
    CASE WHEN run_status = 'FINISHED' AND r.model_type = v.model_type THEN 'registry'
         WHEN model_name IS NOT NULL THEN 'local' ELSE 'none' END AS loaded_from,
    CASE loaded_from WHEN 'registry' THEN left(run_id, 8) WHEN 'local' THEN 'local'
         ELSE 'unknown' END AS model_version
FROM variants v
LEFT JOIN {active_runs} r ON r.experiment_id = v.experiment_id AND recency_rank = 1
LEFT JOIN model_artifacts ON model_name = v.model_type
