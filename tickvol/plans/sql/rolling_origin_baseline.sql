WITH folded AS (
    SELECT *, coalesce(rolling_std_returns, 0) AS score, place <= (4 + fold) * n // 10 AS is_train
    FROM {ordered_rows}, range(1, 6) folds(fold)
    WHERE place <= (5 + fold) * n // 10
), fitted AS (
    SELECT fold, count(*) AS n_train, quantile_cont(future_volatility, 0.95) AS tau,
        avg(score) + 2 * stddev_samp(score) AS z_threshold
    FROM folded WHERE is_train GROUP BY fold HAVING count(*) >= 2
), scored AS (
    SELECT fold AS grp, coalesce(future_volatility >= tau, false)::INT AS label, score,
        score >= z_threshold AS flagged
    FROM folded JOIN fitted USING (fold) WHERE NOT is_train
), decided AS (FROM scored)
SELECT fold::INT AS fold, n_train, n_rows AS n_test, tau, n_positive, z_threshold,
    "precision", recall, f1, pr_auc, roc_auc
FROM {confusion} JOIN {areas} USING (grp) JOIN fitted ON fold = grp
