WITH cumulative AS (
    SELECT window_start AS period, bucket, count(*) FILTER (latency <= high) AS reached
    FROM {windowed_requests}, {latency_buckets} GROUP BY ALL
)
SELECT * RENAME (period AS window_start), round(p95_s, 9) <= 0.8 AS slo_met
FROM {bucket_quantiles}
