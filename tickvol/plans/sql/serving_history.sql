WITH marked AS (
    SELECT *, (model_var, model_version, loaded_from) AS model, model IS DISTINCT FROM
        lag(model) OVER (PARTITION BY instance_name ORDER BY ts, request_id) AS is_change
    FROM {requests} WHERE model_version IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY instance_name ORDER BY ts, request_id)
        AS period_no
    FROM marked
)
SELECT instance_name, period_no, model_var, model_version, loaded_from, min(ts) AS first_ts,
    max(ts) AS last_ts, count(*) AS n_requests, count(*) FILTER (is_error) AS n_errors,
    coalesce(loaded_from = 'none', false) AS model_missing
FROM numbered
GROUP BY ALL
