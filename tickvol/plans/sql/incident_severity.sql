WITH slowest AS (
    SELECT window_start, max(latency) AS slowest FROM {windowed_requests} GROUP BY ALL
)
SELECT window_start, n_requests, error_ratio,
    coalesce((epoch_us(window_start) - epoch_us(first_window)) // 60000000 + 1, 0) AS breach_minutes,
    CASE WHEN error_ratio = 1 THEN 'P0'
         WHEN error_ratio > 0.05 OR breach_minutes > 10 THEN 'P1'
         WHEN error_ratio >= 0.01 OR breach_minutes > 0 THEN 'P2'
         WHEN error_ratio > 0 OR slowest > 0.8 THEN 'P3'
         ELSE 'ok' END AS severity
FROM {stream_slo_windows}
JOIN slowest USING (window_start)
LEFT JOIN {slo_alerts}
    ON rule_name = 'latency_slo' AND window_start BETWEEN first_window AND last_window
