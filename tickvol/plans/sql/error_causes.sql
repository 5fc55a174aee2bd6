SELECT split_part(error_text, ':', 1) AS cause, count(*) AS n_requests,
    count(DISTINCT instance_name) AS n_instances, min(ts) AS first_ts, max(ts) AS last_ts
FROM {requests}
WHERE error_text IS NOT NULL
GROUP BY cause
