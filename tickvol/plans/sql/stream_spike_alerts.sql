WITH spikes AS (
    SELECT *, feature_ts > lag(feature_ts) OVER (PARTITION BY product_id ORDER BY feature_ts)
        + INTERVAL 60 SECOND AS follows_gap
    FROM {predictions}
    WHERE prediction = 1 AND ts <= feature_ts + INTERVAL 60 SECOND
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_gap) OVER (PARTITION BY product_id ORDER BY feature_ts) AS run
    FROM spikes
)
SELECT product_id, min(feature_ts) AS alert_start,
    max(feature_ts) + INTERVAL 60 SECOND AS alert_end, min(ts) AS raised_at,
    count(*) AS n_predictions, max(score) FILTER (isfinite(score)) AS peak_score
FROM numbered
GROUP BY product_id, run
