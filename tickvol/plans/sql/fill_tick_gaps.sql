WITH kept AS (
    SELECT product_id, epoch_us(ts) AS micros, tick_id, (best_bid + best_ask) / 2 AS mid
    FROM ticks
    WHERE isfinite(best_bid) AND isfinite(best_ask) AND best_bid > 0 AND best_ask > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, ts ORDER BY sequence_num DESC, tick_id DESC
    )
), linked AS (
    SELECT *, lead(micros) OVER w AS next_micros, lead(mid) OVER w AS next_mid
    FROM kept WINDOW w AS (PARTITION BY product_id ORDER BY micros)
), grid AS (
    SELECT *,
        unnest(range((micros + 999999) // 1000000 * 1000000, micros + 60000000, 1000000)) AS point
    FROM linked
)
SELECT product_id, to_timestamp(point // 1000000) AS grid_ts, tick_id AS source_tick_id,
    mid AS filled_midprice,
    CASE WHEN point = micros THEN mid
         WHEN next_micros - micros <= 60000000
         THEN mid + (next_mid - mid) * (point - micros) / (next_micros - micros)
    END AS interpolated_midprice
FROM grid
WHERE point = micros OR point < next_micros
