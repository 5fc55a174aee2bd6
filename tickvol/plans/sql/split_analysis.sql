WITH thresholds AS (
    SELECT *, quantile_cont(future_volatility, 0.95) OVER (PARTITION BY split_name) AS own_tau
    FROM {labelled_rows}
)
SELECT split_name, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(future_volatility) AS mean_volatility, stddev_samp(future_volatility) AS std_volatility,
    max(future_volatility) AS max_volatility, tau AS train_tau, own_tau,
    count(*) FILTER (label = 1) AS n_spikes,
    count(*) FILTER (future_volatility >= own_tau) AS n_own_spikes,
    coalesce(max_volatility < tau, false) AS max_below_tau
FROM thresholds
GROUP BY split_name, tau, own_tau
