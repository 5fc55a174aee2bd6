WITH hot AS (
    SELECT product_id, ts, rolling_std_returns,
        ts > lag(ts) OVER (PARTITION BY product_id ORDER BY ts) + INTERVAL 60 SECOND AS follows_gap
    FROM {rolling_features}
    WHERE rolling_std_returns >= (SELECT tau FROM model_artifacts WHERE model_name = 'boosted')
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY product_id ORDER BY ts) AS run
    FROM hot
), bursts AS (
    SELECT product_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS n_rows,
        max(rolling_std_returns) AS peak_volatility
    FROM numbered GROUP BY product_id, run
)
SELECT b.*, count(prediction_id) AS n_predictions, count(*) FILTER (prediction = 1) AS n_warnings,
    max(epoch_us(burst_start) - epoch_us(ts)) FILTER (prediction = 1) / 1e6 AS lead_s
FROM bursts b
LEFT JOIN {predictions} p
    ON p.product_id = b.product_id AND ts >= burst_start - INTERVAL 60 SECOND AND ts < burst_start
GROUP BY ALL
