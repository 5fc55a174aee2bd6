SELECT window_start, count(*) AS n_requests, count(*) FILTER (is_error) AS n_errors,
    n_errors / n_requests AS error_ratio, error_ratio < 0.01 AS error_slo_met,
    p95_s, slo_met AS latency_slo_met
FROM {windowed_requests} LEFT JOIN {latency_quantiles} USING (window_start)
GROUP BY window_start, p95_s, slo_met
