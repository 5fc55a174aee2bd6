SELECT *, quantile_cont(future_volatility, 0.95) FILTER (split_name = 'train') OVER () AS tau,
    coalesce(future_volatility >= tau, false)::INT AS label
FROM {ordered_rows}
