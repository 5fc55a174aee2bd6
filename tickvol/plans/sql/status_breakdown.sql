WITH counts AS (
    SELECT minute_start, coalesce(status_code, 'none') AS status_code,
        coalesce(error_type, 'none') AS error_type, count(*) AS n_requests
    FROM {requests} GROUP BY ALL
)
SELECT *, n_requests / 60 AS per_second,
    sum(n_requests) OVER (PARTITION BY status_code ORDER BY minute_start)::BIGINT AS status_total
FROM counts
