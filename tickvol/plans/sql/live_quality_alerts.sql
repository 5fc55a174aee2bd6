WITH labelled AS (
    SELECT model_type, time_bucket(INTERVAL 1 HOUR, feature_ts) AS hour_start, label, score
    FROM {prediction_outcomes} JOIN {predictions} USING (prediction_id)
    WHERE label IS NOT NULL AND isfinite(score)
), scored AS (
    SELECT struct_pack(h.model_type, h.hour_start, is_own := l.hour_start = h.hour_start) AS grp,
        label, score
    FROM (SELECT DISTINCT model_type, hour_start FROM labelled) h
    JOIN labelled l ON l.model_type = h.model_type
        AND l.hour_start BETWEEN h.hour_start - INTERVAL 24 HOUR AND h.hour_start
), ratings AS (
    SELECT unnest(grp), n_rows, if(n_positive IN (0, n_rows), NULL, pr_auc) AS rating FROM {areas}
)
SELECT model_type, hour_start,
    max(n_rows) FILTER (is_own) AS n_labelled, max(rating) FILTER (is_own) AS pr_auc,
    coalesce(max(n_rows) FILTER (NOT is_own), 0) AS n_reference,
    max(rating) FILTER (NOT is_own) AS reference_pr_auc,
    pr_auc / reference_pr_auc AS quality_ratio,
    coalesce(round(quality_ratio, 9) < 0.9, false) AS alert
FROM ratings
GROUP BY model_type, hour_start
