-- One row per feature row and feature or target; missing values are null.
FROM {ordered_rows} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    midprice_returns, bid_ask_spread, trade_intensity, order_book_imbalance, rolling_std_returns,
    rolling_mean_spread, rolling_mean_imbalance, future_volatility
))
