SELECT count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_s,
    count(*) - count(v) AS n_missing,
    count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v > 0) AS n_above_zero,
    avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, max(v) AS max_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
FROM (SELECT ts, future_volatility AS v FROM {ordered_rows})
