SELECT product_id, lag(ts) OVER (PARTITION BY product_id ORDER BY ts) AS last_ts, ts AS resumed_ts,
    (epoch_us(ts) - epoch_us(last_ts)) / 1000000 AS duration_s
FROM ticks
QUALIFY duration_s > 60
