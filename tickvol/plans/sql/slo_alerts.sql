WITH rules AS (
    SELECT window_start, unnest(['latency_slo', 'latency_warning', 'error_ratio']) AS rule_name,
        unnest([round(p95_s, 9) > 0.8, round(p95_s, 9) > 0.2, 100 * n_errors > n_requests])
            AS breached
    FROM {stream_slo_windows}
), series AS (
    SELECT *, epoch(window_start) / 60
        - row_number() OVER (PARTITION BY rule_name ORDER BY window_start) AS series
    FROM rules WHERE breached
)
SELECT rule_name, min(window_start) AS first_window, max(window_start) AS last_window,
    count(*) AS n_windows, if(rule_name = 'latency_slo', n_windows > 5, n_windows >= 5) AS alert
FROM series
GROUP BY rule_name, series
