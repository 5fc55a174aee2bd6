WITH readings AS (
    SELECT DISTINCT instance_name, ts,
        unnest(latency_buckets || [requests_total, coalesce(errors_total, 0)]) AS reading,
        unnest(range(1, 12)) AS counter
    FROM metric_scrapes
    WHERE up = 1 AND requests_total IS NOT NULL
        AND len(latency_buckets) = 9 AND list_count(latency_buckets) = 9
), changes AS (
    SELECT *, reading - lag(reading) OVER (PARTITION BY instance_name, counter ORDER BY ts) AS change
    FROM readings
), increases AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS period, counter,
        sum(if(change < 0, reading, change))::BIGINT AS increase
    FROM changes WHERE change IS NOT NULL GROUP BY ALL
), cumulative AS (
    SELECT period, counter AS bucket, increase AS reached FROM increases WHERE counter <= 9
)
SELECT period AS minute_start, max(increase) FILTER (counter = 10) AS n_requests,
    max(increase) FILTER (counter = 11) AS n_errors, n_requests / 60 AS request_rate,
    n_errors / nullif(n_requests, 0) AS error_ratio, p95_s
FROM increases LEFT JOIN {bucket_quantiles} USING (period)
GROUP BY period, p95_s
