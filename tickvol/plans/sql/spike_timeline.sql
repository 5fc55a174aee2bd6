SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, split_name, count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_spikes, avg(future_volatility) AS mean_volatility,
    max(future_volatility) AS max_volatility, tau
FROM {labelled_rows}
GROUP BY minute_start, split_name, tau
