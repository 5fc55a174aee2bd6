WITH scored AS {holdout}, tuned AS (
    SELECT grp.model_name AS model_name, max(grp.split_name) AS source,
        arg_max(threshold, grp.split_name) AS best
    FROM {best_thresholds}
    WHERE objective = 'f1' AND has_positive AND grp.split_name IN ('train', 'val')
    GROUP BY 1
), both_kinds AS (
    SELECT *, unnest(['tuned', 'half']) AS threshold_kind,
        coalesce(source, 'default') AS tuned_on, unnest([coalesce(best, 0.5), 0.5]) AS threshold
    FROM scored LEFT JOIN tuned USING (model_name)
), decided AS (
    SELECT struct_pack(model_name, split_name, threshold_kind, tuned_on, threshold) AS grp, label,
        score >= threshold AS flagged
    FROM both_kinds
)
SELECT grp.*, * EXCLUDE (grp) FROM {confusion}
