SELECT DISTINCT ON (request_id) *, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
    if(isfinite(latency_s) AND latency_s >= 0, latency_s, NULL) AS latency,
    coalesce(status_code LIKE '5%', false) AS is_error
FROM api_requests
