-- Per-tick metrics of the relation source_ticks; place numbers each product's ticks in order.
WITH priced AS (
    SELECT *, if(isfinite(best_bid + best_ask), (best_bid + best_ask) / 2, NULL) AS midprice,
        best_bid_quantity + best_ask_quantity AS depth
    FROM source_ticks
)
SELECT tick_id, ts, product_id, sequence_num, row_number() OVER w AS place, midprice,
    CASE WHEN midprice > 0 AND lag(midprice) OVER w > 0
         THEN ln(midprice / lag(midprice) OVER w) END AS midprice_returns,
    if(midprice > 0, (best_ask - best_bid) / midprice, NULL) AS bid_ask_spread,
    if(isfinite(depth) AND depth > 0, (best_bid_quantity - best_ask_quantity) / depth, 0)
        AS order_book_imbalance
FROM priced
WINDOW w AS (PARTITION BY product_id ORDER BY ts, sequence_num, tick_id)
