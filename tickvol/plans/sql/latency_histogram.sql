SELECT instance_name, upper_bound, count(*) FILTER (latency <= high) AS n_cumulative,
    count(*) FILTER (latency <= high AND (bucket = 1 OR latency > low)) AS n_in_bucket
FROM {requests}, {latency_buckets}
WHERE latency IS NOT NULL
GROUP BY ALL
