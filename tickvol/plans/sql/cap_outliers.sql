WITH capped AS (
    SELECT *, quantile_cont(value, 0.999) OVER (PARTITION BY column_name) AS cap
    FROM {column_values} WHERE column_name != 'future_volatility'
), lowered AS (
    SELECT row_id, column_name, if(value > cap, cap, value) AS result,
        count(*) FILTER (value > cap) OVER (PARTITION BY row_id)::INT AS n_capped
    FROM capped
)
SELECT * EXCLUDE (n_capped), n_capped
FROM lowered PIVOT (max(result) FOR column_name IN (
    'midprice_returns', 'bid_ask_spread', 'trade_intensity', 'order_book_imbalance',
    'rolling_std_returns', 'rolling_mean_spread', 'rolling_mean_imbalance'
))
