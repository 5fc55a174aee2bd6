-- P50, P95 and P99 of the relation cumulative(period, bucket, reached).
WITH counted AS (
    SELECT *, lag(reached, 1, 0) OVER (PARTITION BY period ORDER BY bucket) AS below,
        arg_max(reached, bucket) OVER (PARTITION BY period) AS n_timed
    FROM cumulative JOIN {latency_buckets} USING (bucket)
), estimates AS (
    SELECT period, n_timed, q, arg_min(
        if(bucket = 9, low, low + (high - low) * (q * n_timed - below) / (reached - below)), bucket
    ) AS estimate
    FROM counted, (VALUES (0.5e0), (0.95e0), (0.99e0)) quantiles(q)
    WHERE n_timed > 0 AND reached >= q * n_timed
    GROUP BY ALL
)
SELECT period, n_timed, max(estimate) FILTER (q = 0.5) AS p50_s,
    max(estimate) FILTER (q = 0.95) AS p95_s, max(estimate) FILTER (q = 0.99) AS p99_s
FROM estimates
GROUP BY ALL
