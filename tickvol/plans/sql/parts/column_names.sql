-- The features and the target, which get a row each even if they have no values.
SELECT unnest([
    'midprice_returns', 'bid_ask_spread', 'trade_intensity', 'order_book_imbalance',
    'rolling_std_returns', 'rolling_mean_spread', 'rolling_mean_imbalance', 'future_volatility'
]) AS column_name
