-- The features of source_ticks, by pairing each tick with every tick of its window.
WITH metrics AS {tick_metrics}
SELECT t.tick_id, t.ts, t.product_id, t.sequence_num, t.midprice, t.midprice_returns,
    t.bid_ask_spread, count(w.midprice) / 60 AS trade_intensity, t.order_book_imbalance,
    stddev_samp(w.midprice_returns) * (min(w.midprice_returns) < max(w.midprice_returns))::INT
        AS rolling_std_returns,
    avg(w.bid_ask_spread) AS rolling_mean_spread,
    avg(w.order_book_imbalance) AS rolling_mean_imbalance
FROM metrics t
JOIN metrics w
    ON w.product_id = t.product_id AND w.place <= t.place
    AND epoch_us(w.ts) > epoch_us(t.ts) - 60000000
WHERE t.midprice_returns IS NOT NULL
GROUP BY ALL
HAVING count(w.midprice_returns) >= 2
