SELECT minute_start, count(*) AS n_requests, count(*) FILTER (is_error) AS n_errors,
    n_requests / 60 AS request_rate, n_errors / 60 AS error_rate
FROM {requests}
GROUP BY minute_start
