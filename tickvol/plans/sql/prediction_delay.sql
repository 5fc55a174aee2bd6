SELECT model_type, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    count(*) AS n_predictions, count(delay) AS n_timed, avg(delay) AS mean_delay_s,
    quantile_cont(delay, 0.95) AS p95_delay_s, max(delay) AS max_delay_s,
    count(*) FILTER (delay >= 2) AS n_slow, count(*) FILTER (delay >= 60) AS n_stale
FROM (SELECT *, (epoch_us(ts) - epoch_us(feature_ts)) / 1e6 AS delay FROM {predictions})
GROUP BY ALL
