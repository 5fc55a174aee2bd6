-- Every prediction with the volatility of the feature rows of source_ticks that followed it.
WITH measured AS (
    SELECT prediction_id, count(midprice_returns) AS n_returns,
        stddev_samp(midprice_returns) * (min(midprice_returns) < max(midprice_returns))::INT
            AS realised_volatility
    FROM {predictions} p
    LEFT JOIN {tick_features} f
        ON f.product_id = p.product_id
        AND f.ts > feature_ts AND f.ts <= feature_ts + INTERVAL 60 SECOND
    GROUP BY prediction_id
)
SELECT measured.*, (realised_volatility >= tau)::INT AS label,
    CASE label WHEN 1 THEN if(prediction = 1, 'tp', 'fn')
               WHEN 0 THEN if(prediction = 1, 'fp', 'tn')
               ELSE 'unknown' END AS outcome
FROM measured
JOIN {predictions} USING (prediction_id)
LEFT JOIN model_artifacts ON model_name = model_type
