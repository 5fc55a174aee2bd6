WITH served AS (
    SELECT coalesce(model_var, 'none') AS model_var, count(*) AS n_requests,
        count(*) FILTER (status_code = '200') AS n_success, n_requests - n_success AS n_failed,
        100 * n_success / n_requests AS success_pct,
        n_requests / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 0) AS throughput,
        min(latency) AS min_s, avg(latency) AS mean_s, max(latency) AS max_s,
        stddev_pop(latency) AS std_s, median(latency) AS median_s,
        quantile_cont(latency, 0.95) AS p95_linear_s, quantile_cont(latency, 0.99) AS p99_linear_s,
        list(latency ORDER BY latency) AS sorted, count(latency) AS m
    FROM {requests} GROUP BY 1
)
SELECT * EXCLUDE (sorted, m), sorted[m * 50 // 100 + 1] AS p50_s,
    sorted[m * 95 // 100 + 1] AS p95_s, sorted[m * 99 // 100 + 1] AS p99_s
FROM served
