WITH source_ticks AS (
    SELECT *, message_id AS tick_id FROM {parse_ticks} JOIN {messages} USING (message_id)
    WHERE NOT is_control AND received_at <= ts + INTERVAL 10 SECOND
), inputs AS (
    SELECT *, tick_id AS id FROM {tick_features}
)
SELECT id AS message_id, product_id, ts AS feature_ts, rolling_std_returns, probability AS score,
    (probability >= 0.5)::INT AS prediction
FROM {stored_scores}
WHERE model_name = 'boosted'
