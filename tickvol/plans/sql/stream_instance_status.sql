WITH models AS (
    SELECT DISTINCT ON (instance_name) instance_name, model_var, model_version, loaded_from
    FROM api_requests WHERE model_version IS NOT NULL ORDER BY ts DESC, request_id DESC
), successes AS (
    SELECT instance_name, max(ts) FILTER (status_code = '200') AS last_success_ts,
        (epoch_us(max(max(ts)) OVER ()) - epoch_us(last_success_ts)) / 1e6 AS age_s
    FROM api_requests GROUP BY instance_name
)
SELECT instance_name, model_var, model_version, loaded_from, last_success_ts, age_s,
    CASE WHEN age_s < 60 THEN 'green' WHEN age_s < 300 THEN 'yellow' ELSE 'red' END AS freshness
FROM successes LEFT JOIN models USING (instance_name)
