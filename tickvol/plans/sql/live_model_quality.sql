WITH decided AS (
    SELECT struct_pack(model_type, hour_start := time_bucket(INTERVAL 1 HOUR, feature_ts)) AS grp,
        label, score, prediction = 1 AS flagged
    FROM {prediction_outcomes} JOIN {predictions} USING (prediction_id)
    WHERE feature_ts IS NOT NULL
), scored AS (
    FROM decided WHERE label IS NOT NULL AND isfinite(score)
), unknowns AS (
    SELECT grp, count(*) - count(label) AS n_unknown FROM decided GROUP BY grp
)
SELECT unnest(grp), n_unknown, tp, fp, tn, fn, "precision", recall, f1,
    coalesce(pr_auc, 0) AS pr_auc, roc_auc
FROM unknowns JOIN {confusion} USING (grp) LEFT JOIN {areas} USING (grp)
