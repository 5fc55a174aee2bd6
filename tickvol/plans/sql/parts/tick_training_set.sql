-- The features and the target of source_ticks.
SELECT *,
    stddev_samp(midprice_returns) OVER ahead
        * (min(midprice_returns) OVER ahead < max(midprice_returns) OVER ahead)::INT
        AS future_volatility
FROM {tick_features}
WINDOW ahead AS (
    PARTITION BY product_id ORDER BY epoch_us(ts) RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING
)
