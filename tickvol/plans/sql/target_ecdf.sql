SELECT row_id, future_volatility,
    row_number() OVER (ORDER BY future_volatility, row_id) AS sort_position,
    sort_position / n AS cdf
FROM {ordered_rows}
WHERE future_volatility IS NOT NULL
