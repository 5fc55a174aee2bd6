WITH ordered AS {ordered_rows}, candidates AS (
    SELECT unnest([50, 75, 90, 95, 97.5, 99, 99.5, 99.9])::DOUBLE AS threshold_percentile,
        unnest(quantile_cont(future_volatility, [0.5, 0.75, 0.9, 0.95, 0.975, 0.99, 0.995, 0.999]))
            AS tau
    FROM ordered
)
SELECT threshold_percentile, tau, count(*) FILTER (future_volatility >= tau) AS n_at_or_above,
    100 * n_at_or_above / nullif(count(row_id), 0) AS pct_at_or_above
FROM candidates LEFT JOIN ordered ON true
GROUP BY threshold_percentile, tau
