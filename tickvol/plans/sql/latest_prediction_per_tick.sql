WITH published AS (
    FROM {predictions} QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY product_id, ts)
)
SELECT tick_id, prediction_id, prediction, score, (epoch_us(t.ts) - epoch_us(p.ts)) / 1e6 AS age_s
FROM ticks t ASOF LEFT JOIN published p ON t.product_id = p.product_id AND t.ts >= p.ts
