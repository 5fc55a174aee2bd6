SELECT model_type, product_id,
    count(*) FILTER (prediction = 1) AS n_spikes, count(*) - n_spikes AS n_normal,
    100 * n_spikes / count(*) AS spike_pct,
    avg(probability) FILTER (isfinite(probability)) AS mean_probability,
    stddev_pop(probability) FILTER (isfinite(probability)) AS std_probability,
    count(*) FILTER (isnan(
        abs(features.midprice_returns) + abs(features.bid_ask_spread)
        + abs(features.trade_intensity) + abs(features.order_book_imbalance)
        + abs(features.rolling_std_returns) + abs(features.rolling_mean_spread)
        + abs(features.rolling_mean_imbalance)
    ) IS NOT FALSE) AS n_imputed,
    max(ts) AS last_ts
FROM {predictions}
GROUP BY model_type, product_id
