WITH inputs AS (
    SELECT *, if(isfinite(rolling_std_returns), rolling_std_returns, 0) AS x
    FROM feature_rows JOIN {stratified_split} USING (row_id)
), fitted AS (
    SELECT tau, avg(x) AS z_mean, stddev_samp(x) AS z_std, z_mean + 2 * z_std AS z_threshold
    FROM inputs WHERE split_name = 'train' GROUP BY tau HAVING count(*) >= 2
), scored AS (
    SELECT split_name AS grp, label, 1 / (1 + exp(2 - (x - z_mean) / (z_std + 1e-8))) AS score,
        x >= z_threshold AS flagged
    FROM inputs, fitted WHERE split_name != 'train'
), decided AS (FROM scored)
SELECT grp AS split_name, fitted.*, tp, fp, tn, fn, "precision", recall, f1, pr_auc, roc_auc
FROM {confusion} JOIN {areas} USING (grp), fitted
