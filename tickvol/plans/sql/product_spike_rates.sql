WITH labelled AS (
    SELECT *, quantile_cont(future_volatility, 0.95) OVER () AS tau FROM {forward_volatility}
)
SELECT product_id, count(*) AS n_rows, count(future_volatility) AS n_targets,
    count(*) FILTER (future_volatility >= tau * (1 - 1e-9)) AS n_spikes,
    n_spikes / n_rows AS spike_rate, max(future_volatility) AS max_volatility, tau
FROM labelled
GROUP BY product_id, tau
