WITH cells AS (
    SELECT *, isfinite(value) AND if(name LIKE '%quantity', value >= 0, value > 0) AS is_usable
    FROM ticks UNPIVOT INCLUDE NULLS (
        value FOR name IN (best_bid, best_ask, best_bid_quantity, best_ask_quantity)
    )
), filled AS (
    SELECT *, if(
        max(ts) FILTER (is_usable) OVER w >= ts - INTERVAL 60 SECOND,
        last_value(if(is_usable, value, NULL) IGNORE NULLS) OVER w,
        NULL
    ) AS result
    FROM cells
    WINDOW w AS (PARTITION BY product_id, name ORDER BY ts, sequence_num, tick_id)
)
SELECT tick_id, ts, product_id,
    max(result) FILTER (name = 'best_bid') AS best_bid,
    max(result) FILTER (name = 'best_ask') AS best_ask,
    max(result) FILTER (name = 'best_bid_quantity') AS best_bid_quantity,
    max(result) FILTER (name = 'best_ask_quantity') AS best_ask_quantity,
    count(result) FILTER (is_usable IS NOT TRUE)::INT AS n_filled
FROM filled
GROUP BY ALL
