WITH scored AS {holdout}, decided AS (
    SELECT struct_pack(model_name, split_name, objective, threshold) AS grp, label,
        score >= threshold AS flagged
    FROM scored JOIN {best_thresholds} USING (grp)
)
SELECT grp.*, "precision", recall FROM {confusion}
