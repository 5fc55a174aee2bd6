WITH swept AS (
    SELECT *, unnest([85, 90, 95]) AS threshold_percentile,
        unnest(quantile_cont(future_volatility, [0.85, 0.90, 0.95]) OVER ()) AS tau
    FROM {ordered_rows}
)
SELECT threshold_percentile, coalesce(split_name, 'all') AS split_name, tau, count(*) AS n_rows,
    count(*) FILTER (future_volatility >= tau) AS n_positive,
    100 * n_positive / n_rows AS positive_pct
FROM swept
GROUP BY threshold_percentile, tau, ROLLUP (split_name)
