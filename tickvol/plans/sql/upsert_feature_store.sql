SELECT product_id, ts, * EXCLUDE (product_id, ts, future_volatility, place, n, split_name),
    arg_max(future_volatility, row_id) OVER (PARTITION BY product_id, ts) AS future_volatility
FROM {ordered_rows}
QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, ts)
